"""Text templates for detecting common licenses, keyed by SPDX identifier.

Each license has templates for its usual short notices. Licenses that files include in full or as
a standard header also have a template for their opening terms.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the {0}
as published by the Free Software Foundation, either version {1} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {0} for more details.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _name_variants(*names: str) -> tuple[str, ...]:
    """Return the common notice phrasings for each license name."""
    phrasings = (
        "{}",
        "This work is licensed under the {}",
        "Licensed under {}",
        "Released under the {}",
    )
    return tuple(phrasing.format(name) for name in names for phrasing in phrasings)


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    return (_GNU.format(name, version), *_name_variants(f"{name}, version {version}"))


def _creative_commons_templates(short_name: str, long_name: str) -> tuple[str, ...]:
    return _name_variants(
        f"CC {short_name} 4.0",
        f"Creative Commons {long_name} 4.0 International License",
    )


_LICENSE_TEXTS = {
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": (_APACHE, *_name_variants("Apache License, Version 2.0")),
    "BSD-2-Clause": (_BSD.format(""), *_name_variants("BSD 2-Clause License")),
    "BSD-3-Clause": (
        _BSD.format(_BSD_THIRD_CLAUSE),
        *_name_variants("BSD 3-Clause License"),
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": _name_variants("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "ISC": (_ISC, *_name_variants("ISC License")),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "MIT": (_MIT, *_name_variants("MIT License")),
    "MPL-2.0": (_MOZILLA, *_name_variants("Mozilla Public License, Version 2.0")),
    "Unlicense": (_UNLICENSE,),
}

TEMPLATES = {
    spdx_id: (f"SPDX-License-Identifier: {spdx_id}", *texts)
    for spdx_id, texts in _LICENSE_TEXTS.items()
} | {ALL_RIGHTS_RESERVED: ("All rights reserved.",)}
