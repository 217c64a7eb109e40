"""Schemas and naming conventions shared by solver files and landed tables.

Solver files use mixed-case column names (``As1Ti``, ``reinfStep1``); landed tables use lower snake case.
The suffixes i and j denote the two ends of an element.
"""

from typing import NamedTuple


class Field(NamedTuple):
    """A column of a standard table: its file header, landed column name and SQLite type."""

    header: str
    name: str
    type: str


# The 26 metrics in standard order: longitudinal steel, shear steel, steel ratio, crack width,
# stirrup spacing and anchorage length.
METRIC_HEADERS = (
    "As1Ti",
    "As1Tj",
    "As1Bi",
    "As1Bj",
    "As2Ti",
    "As2Tj",
    "As2Bi",
    "As2Bj",
    "Asw1i",
    "Asw1j",
    "Asw2i",
    "Asw2j",
    "Reinf1",
    "Reinf2",
    "Crack1i",
    "Crack1j",
    "Crack2i",
    "Crack2j",
    "Sw1i",
    "Sw1j",
    "Sw2i",
    "Sw2j",
    "ls1i",
    "ls1j",
    "ls2i",
    "ls2j",
)
METRICS = tuple(header.lower() for header in METRIC_HEADERS)
LONGITUDINAL = METRICS[:8]
AREAS = METRICS[:12]
AREA_HEADERS = METRIC_HEADERS[:12]
AREA_PREFIX = "As"

# The two shear directions that act together at each end of a shell.
SHEAR_PAIRS = {"i": ("asw1i", "asw2i"), "j": ("asw1j", "asw2j")}
SHEAR = METRICS[8:12]
SHEAR_SUMS = tuple(f"shear_sum_{end}" for end in SHEAR_PAIRS)

# Element type codes.
BAR = 1
SHELL_ELEMENT_TYPE = 2

# The two standard tables of a solver database.
ELEMENTS_TABLE = "Elements"
ELEMENT_FIELDS = (
    Field("elemId", "elem_id", "INT"),
    Field("elemType", "elem_type", "INT"),
    Field("CGrade", "c_grade", "TEXT"),
    Field("SLGrade", "sl_grade", "TEXT"),
    Field("STGrade", "st_grade", "TEXT"),
    Field("CSType", "cs_type", "INT"),
    Field("b1", "b1", "REAL"),
    Field("h1", "h1", "REAL"),
    Field("a1", "a1", "REAL"),
    Field("a2", "a2", "REAL"),
    Field("t1", "t1", "REAL"),
    Field("t2", "t2", "REAL"),
    Field("reinfStep1", "reinf_step1", "REAL"),
    Field("reinfStep2", "reinf_step2", "REAL"),
    Field("a3", "a3", "REAL"),
    Field("a4", "a4", "REAL"),
)
PROPERTY_FIELDS = ELEMENT_FIELDS[1:]
PROPERTIES = tuple(field.name for field in PROPERTY_FIELDS)

ENVELOPE_TABLE = "Enveloped Reinforcement"
RESULT_KEY_FIELDS = (
    Field("setN", "set_n", "INT"),
    Field("elemId", "elem_id", "INT"),
    Field("elemType", "elem_type", "INT"),
)
ENVELOPE_FIELDS = RESULT_KEY_FIELDS + tuple(
    Field(name, name.lower(), "REAL") for name in METRIC_HEADERS
)

STANDARD_TABLES = {ELEMENTS_TABLE: ELEMENT_FIELDS, ENVELOPE_TABLE: ENVELOPE_FIELDS}

# Export schema of the source report.
REPORT_TABLE = "EnvelopedReinforcement"
REPORT_FIELDS = (
    Field("Element_ID", "element_id", "INTEGER"),
    Field("Reinforcement_Type", "reinforcement_type", "TEXT"),
    Field("Max_Value", "max_value", "REAL"),
    Field("Source_DB", "source_db", "TEXT"),
    Field("Source_Table", "source_table", "TEXT"),
    Field("Source_SetN", "source_set_n", "INTEGER"),
)
REPORT_COLUMNS = tuple(field.name for field in REPORT_FIELDS)
REPORT_KEYS = REPORT_COLUMNS[:2]

# Composite key that identifies a file in a table of files.
FILE_KEY = ("folder", "file_name")

# Output file and folder names. Output databases are never read as sources.
ENVELOPE_FILE = "Envelope.db"
SUMMED_ENVELOPE_FILE = "Envelope_Summed.db"
REPORT_DATABASE_FILE = "Enveloped_Reinforcement_Analysis.db"
REPORT_CSV_FILE = "Enveloped_Reinforcement_Analysis.csv"
OUTPUT_DATABASES = (
    ENVELOPE_FILE,
    SUMMED_ENVELOPE_FILE,
    REPORT_DATABASE_FILE,
    "__temp_envelope.db",
)
EXPORT_FOLDER = "csv_extracted"
BEAM_FILE = "beam.csv"
BEAM_FIELDS = (
    Field("Elem", "elem_id", "INT"),
    Field("node_i", "node_i", "INT"),
    Field("node_j", "node_j", "INT"),
)


class Conventions(NamedTuple):
    """Naming conventions for the databases a solver writes and the files it reads. Defaults to the standard names.

    Reports cover the columns whose names start with ``area_prefix``. Each entry in ``shear_pairs`` is two of the 26
    metrics joined by '+'; for shells, the summed envelope stores their sum in the first and zero in the second. An
    element is a shell if its type, as a string, exactly matches ``shell_type``.
    """

    element_column: str = "elemId"
    set_column: str = "setN"
    type_column: str = "elemType"
    elements_table: str = ELEMENTS_TABLE
    envelope_table: str = ENVELOPE_TABLE
    report_table: str = REPORT_TABLE
    envelope_file: str = ENVELOPE_FILE
    summed_envelope_file: str = SUMMED_ENVELOPE_FILE
    report_database_file: str = REPORT_DATABASE_FILE
    report_csv_file: str = REPORT_CSV_FILE
    area_prefix: str = AREA_PREFIX
    shear_pairs: tuple[str, ...] = ("Asw1i+Asw2i", "Asw1j+Asw2j")
    shell_type: str = str(SHELL_ELEMENT_TYPE)

    @property
    def standard_tables(self) -> dict[str, tuple[Field, ...]]:
        """The schemas of the two standard tables, using the configured table and key column names."""
        return {
            self.elements_table: self.spelt(ELEMENT_FIELDS),
            self.envelope_table: self.spelt(ENVELOPE_FIELDS),
        }

    @property
    def output_databases(self) -> tuple[str, ...]:
        """The configured and standard output database names, which are excluded from sources."""
        db_names = (
            self.envelope_file,
            self.summed_envelope_file,
            self.report_database_file,
        )
        if len(set(db_names)) < len(db_names) or not all(
            name.endswith(".db") for name in db_names
        ):
            raise ValueError(
                f"Output databases need different names that end with .db, unlike {db_names}."
            )
        return tuple(dict.fromkeys(db_names + OUTPUT_DATABASES))

    @property
    def summed_metrics(self) -> dict[str, tuple[str, ...]]:
        """The shear pairs as landed column names, keyed by the first metric of each pair."""
        pairs = [pair.split("+") for pair in self.shear_pairs]
        if any(
            len(pair) != 2 or not set(pair) <= set(METRIC_HEADERS) for pair in pairs
        ):
            raise ValueError(
                f"A shear pair is two of the standard metrics joined by '+', unlike {self.shear_pairs}."
            )
        return {
            first.lower(): (first.lower(), second.lower()) for first, second in pairs
        }

    def spelt(self, schema: tuple[Field, ...]) -> tuple[Field, ...]:
        """Return a standard schema with its key column headers replaced by the configured names."""
        key_headers = {
            "elem_id": self.element_column,
            "set_n": self.set_column,
            "elem_type": self.type_column,
        }
        return tuple(
            field._replace(header=key_headers.get(field.name, field.header))
            for field in schema
        )


DEFAULT_CONVENTIONS = Conventions()
