"""Default notice templates for licence scanning."""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. A match must contain all ``names`` verbatim, since one word can add a restriction."""

    license: str
    text: str
    names: tuple[str, ...] = ()


# A one-line notice is one of these prefixes followed by a licence name.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)

# Pairs of SPDX identifier and common name. The identifier is unversioned if the name has no version.
_LICENSE_NAMES = (
    ("0BSD", "the Zero-Clause BSD License"),
    ("Apache", "the Apache License"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD", "the BSD License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-4-Clause", "the BSD 4-Clause License"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0"),
    ("ISC", "the ISC License"),
    ("MIT", "the MIT License"),
    ("MIT-0", "the MIT No Attribution License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("Unlicense", "the Unlicense"),
)
# GNU licences, with each version's date as it appears in the title of the full text.
_GNU_LICENSES = (
    ("AGPL", "Affero General", {"3": "19 November 2007"}),
    ("GPL", "General", {"1": "February 1989", "2": "June 1991", "3": "29 June 2007"}),
    ("LGPL", "Library General", {"2": "June 1991"}),
    ("LGPL", "Lesser General", {"2.1": "February 1999", "3": "29 June 2007"}),
)
# Official and common spellings of the Creative Commons terms.
_CC_TERMS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Opening lines of the full texts of other licences.
_TITLES = (
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
)

# Standard file headers prescribed by the licences.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_HEADERS = (
    Template("All-Rights-Reserved", "All rights reserved."),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0",),
    ),
    Template("BSD-2-Clause", _BSD_CLAUSES),
    Template(
        "BSD-3-Clause",
        f"{_BSD_CLAUSES} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
        ("endorse",),
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("Mozilla Public License",),
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def _build_standard_templates() -> tuple[Template, ...]:
    names, titles, headers = list(_LICENSE_NAMES), list(_TITLES), list(_HEADERS)
    spdx_ids = [code for code, _ in _LICENSE_NAMES if code not in ("Apache", "BSD")]
    for code, kind, versions in _GNU_LICENSES:
        name = f"GNU {kind} Public License"
        names.append((code, f"the {name}"))
        for version, date in versions.items():
            spdx_id = f"{code}-{float(version)}"
            header = _GNU_HEADER.format(kind=kind, version=version)
            names += [
                (spdx_id, f"the {name}, version {version}"),
                (spdx_id, f"the {name} v{version}"),
            ]
            titles.append((spdx_id, f"{name} Version {version}, {date}"))
            headers.append(Template(spdx_id, header, (name, f"version {version}")))
            spdx_ids += [spdx_id, f"{spdx_id}-only", f"{spdx_id}-or-later"]
    for terms, version in product(_CC_LICENSES, _CC_VERSIONS):
        code, spellings = f"CC-{terms}-{version}", product(
            *map(_CC_TERMS.get, terms.split("-"))
        )
        names.append((code, f"CC {terms} {version}"))
        titles += [
            (code, f"Creative Commons {'-'.join(spelling)} {version}")
            for spelling in spellings
        ]
        spdx_ids.append(code)
    titles += [
        (code, f"SPDX-License-Identifier: {code}") for code in dict.fromkeys(spdx_ids)
    ]
    notices = product(names, _NOTICE_PREFIXES)
    return (
        *headers,
        *(
            Template(code, f"{prefix} {name}", (name.removeprefix("the "),))
            for (code, name), prefix in notices
        ),
        *(Template(code, title, (title,)) for code, title in titles),
    )


TEMPLATES = _build_standard_templates()
