"""Text templates for detecting common licences, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence.

    A matching passage must contain all ``keywords``, which distinguish similarly worded licences.
    A ``fallback`` template applies only when no other template matches the file.
    """

    license: str
    text: str
    keywords: str
    fallback: bool = False


# SPDX identifier -> {name used in notices: required keywords}.
_LICENSE_NAMES = {
    "MIT": {"the MIT License": "mit"},
    "ISC": {"the ISC License": "isc"},
    "BSD-2-Clause": {"the BSD 2-Clause License": "bsd 2"},
    "BSD-3-Clause": {"the BSD 3-Clause License": "bsd 3"},
    "Apache-2.0": {
        "the Apache License, Version 2.0": "apache 2",
        "Apache License 2.0": "apache 2",
    },
    "MPL-2.0": {"the Mozilla Public License, version 2.0": "mozilla 2"},
    "GPL-2.0": {
        "the GNU General Public License, version 2": "gnu 2",
        "the GPLv2": "gplv2",
    },
    "GPL-3.0": {
        "the GNU General Public License, version 3": "gnu 3",
        "the GPLv3": "gplv3",
    },
    "LGPL-2.1": {"the GNU Lesser General Public License, version 2.1": "lesser 2 1"},
    "LGPL-3.0": {"the GNU Lesser General Public License, version 3": "lesser 3"},
    "AGPL-3.0": {"the GNU Affero General Public License, version 3": "affero 3"},
    "CC0-1.0": {"CC0 1.0 Universal": "cc0"},
    "CC-BY-4.0": {
        "the Creative Commons Attribution 4.0 International License": "attribution 4"
    },
    "CC-BY-SA-4.0": {
        "the Creative Commons Attribution-ShareAlike 4.0 License": "sharealike 4"
    },
    "CC-BY-NC-4.0": {
        "Creative Commons Attribution-NonCommercial 4.0": "noncommercial 4"
    },
    "CC-BY-ND-4.0": {
        "Creative Commons Attribution-NoDerivatives 4.0": "noderivatives 4"
    },
    "CC-BY-NC-SA-4.0": {},
    "CC-BY-NC-ND-4.0": {},
    "Unlicense": {"the Unlicense": "unlicense"},
}
# Phrases that precede the licence name or identifier in one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
    "SPDX-License-Identifier:",
)

# Standard licence headers and grant clauses.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version. This program is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more
details."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_APACHE_TITLE = """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS
AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

# SPDX identifier -> (kind, version, release date) for each GNU licence.
_GNU = {
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}

TEMPLATES = (
    *(
        Template(spdx_id, f"{prefix} {name}", keywords)
        for spdx_id, names in _LICENSE_NAMES.items()
        for name, keywords in {spdx_id: spdx_id, **names}.items()
        for prefix in _NOTICE_PREFIXES
    ),
    *(
        Template(spdx_id, text, f"gnu {kind} {version}")
        for spdx_id, (kind, version, date) in _GNU.items()
        for text in (
            _GNU_HEADER.format(kind=kind, version=version),
            f"GNU {kind} Public License Version {version}, {date}",
        )
    ),
    Template("Apache-2.0", _APACHE_HEADER, "apache"),
    Template("Apache-2.0", _APACHE_TITLE, "apache"),
    Template("MPL-2.0", _MOZILLA_HEADER, "mozilla"),
    Template("MIT", _MIT, "sublicense"),
    Template("ISC", _ISC, "fee"),
    Template("BSD-2-Clause", _BSD, "redistributions"),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "redistributions endorse"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
    Template(
        "LicenseRef-Proprietary",
        "All rights reserved.",
        "rights reserved",
        fallback=True,
    ),
)
