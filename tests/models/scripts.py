"""Reference implementations of jobs that decode and patch solver input scripts."""

import re
from collections import Counter, defaultdict
from contextlib import suppress

from loadcrest.plans.scripts import INSERT, MARKER
from tests.support import read_rows


def _decode(content: bytes | None) -> tuple[str, str | None]:
    for encoding in ("utf-8", "cp1251") if content is not None else ():
        with suppress(UnicodeDecodeError):
            return encoding, re.sub("\r\n?", "\n", content.decode(encoding))
    return "failed", None


def _patch(content: bytes | None) -> tuple:
    _, text = _decode(content)
    if text is None or INSERT in text or MARKER not in text:
        return (
            (
                "failed"
                if text is None
                else "skipped_duplicate" if INSERT in text else "skipped_no_target"
            ),
            None,
            None,
        )
    match = re.match(f"(?s)(.*){re.escape(MARKER)}[^\n]*\n?", text)
    return (
        "successful",
        match[1].count("\n") + 1,
        match[0] + INSERT + text[match.end() :],
    )


def decode_text_files(dataset):
    for file in read_rows(dataset, "text_files"):
        encoding, text = _decode(file["content"])
        line_count = None if text is None else len(re.findall("[^\n]*\n|[^\n]+", text))
        yield file["folder"], file["file_name"], encoding, line_count, text


def patch_text_files(dataset):
    return [
        (file["folder"], file["file_name"], *_patch(file["content"]))
        for file in read_rows(dataset, "text_files")
    ]


def patch_status_counts(dataset):
    counts_by_run = defaultdict(Counter)
    for file in read_rows(dataset, "text_files"):
        status, _, patched = _patch(file["content"])
        counts_by_run[file["folder"], 1][status] += 1
        counts_by_run[file["folder"], 2][
            _patch(patched.encode() if patched else file["content"])[0]
        ] += 1
    statuses = ("successful", "skipped_duplicate", "skipped_no_target", "failed")
    return [
        (*key, counts.total(), *(counts[status] for status in statuses))
        for key, counts in counts_by_run.items()
    ]
