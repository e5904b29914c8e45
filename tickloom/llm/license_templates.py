"""Default templates for licence scanning: public licence notices and identifying phrases."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text that matches when at least ``min_coverage`` of its words appear in order."""

    label: str
    text: str
    min_coverage: float = 1.0


BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

_EXTRA_PHRASES = (
    Template("mit", "spdx license identifier mit"),
    Template("apache-2", "spdx license identifier apache 2"),
    Template("bsd-2-clause", "bsd 2 clause"),
    Template("bsd-3-clause", "bsd 3 clause"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-2", "spdx license identifier gpl 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-3", "spdx license identifier gpl 3"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by", "cc by 4 0"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc0", "cc0 1 0"),
    Template("all-rights-reserved", "all rights reserved"),
)

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
"""

_APACHE_2 = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""

_BSD_2_CLAUSE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary
form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.
"""

_MPL_2 = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public
License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

_NOTICE_TEXTS = {
    "mit": _MIT,
    "apache-2": _APACHE_2,
    "bsd-2-clause": _BSD_2_CLAUSE,
    "bsd-3-clause": _BSD_2_CLAUSE + _BSD_THIRD_CLAUSE,
    "isc": _ISC,
    "mpl-2": _MPL_2,
    "unlicense": _UNLICENSE,
    "gpl-2": _GNU.format(kind="General", version="2"),
    "gpl-3": _GNU.format(kind="General", version="3"),
    "lgpl-2.1": _GNU.format(kind="Lesser General", version="2.1"),
    "lgpl-3": _GNU.format(kind="Lesser General", version="3"),
    "agpl-3": _GNU.format(kind="Affero General", version="3"),
}

NOTICES = tuple(
    Template(label, text, min_coverage=0.7) for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = (*BASE_PHRASES, *_EXTRA_PHRASES, *NOTICES)
