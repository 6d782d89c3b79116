"""Public license phrases and notice templates used for license detection, mapped to their labels."""

# Phrases that identify a license wherever their words appear consecutively.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# SPDX license identifiers. Suffixes such as "-only" and "-or-later" do not affect the label.
_SPDX_IDENTIFIERS = {
    "mit": ("MIT",),
    "apache": ("Apache-2.0",),
    "gpl": ("GPL-2.0", "GPL-3.0"),
    "lgpl": ("LGPL-2.1", "LGPL-3.0"),
    "agpl": ("AGPL-3.0",),
    "bsd": ("BSD-2-Clause", "BSD-3-Clause", "0BSD"),
    "mpl": ("MPL-2.0",),
    "epl": ("EPL-1.0", "EPL-2.0"),
    "isc": ("ISC",),
    "zlib": ("Zlib",),
    "boost": ("BSL-1.0",),
    "unlicense": ("Unlicense",),
    "cc": ("CC-BY", "CC0-1.0"),
    "noncommercial": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
}

# Common one-line notices.
_SHORT_NOTICES = {
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Licensed under the GNU General Public License": "gpl",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "Distributed under the Boost Software License, Version 1.0": "boost",
    "This work is licensed under a Creative Commons Attribution": "cc",
    "Licensed under CC BY": "cc",
    "Licensed under CC BY-NC": "noncommercial",
    "Creative Commons Attribution-NonCommercial": "noncommercial",
    "All rights reserved": "reserved",
}

# The grants and conditions of short licenses, and the standard file headers of long ones.
_FULL_NOTICES = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
    to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
    copyright notice and this permission notice shall be included in all copies or substantial portions of the
    Software.""": "mit",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
    with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
    and limitations under the License.""": "apache",
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
    Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
    any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General
    Public License for more details.""": "gpl",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this
    list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""": "bsd",
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at""": "mpl",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.""": "isc",
    """Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
    alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not
    be misrepresented; you must not claim that you wrote the original software.""": "zlib",
    """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
    any purpose, commercial or non-commercial, and by any means.""": "unlicense",
}

# Notices are often truncated, so a prefix of this many words is also used as a template.
_PREFIX_WORDS = 20

TEMPLATES = {
    **{
        f"SPDX-License-Identifier: {name}": label
        for label, names in _SPDX_IDENTIFIERS.items()
        for name in names
    },
    **_SHORT_NOTICES,
    **{
        " ".join(notice.split()[:_PREFIX_WORDS]): label
        for notice, label in _FULL_NOTICES.items()
    },
    **_FULL_NOTICES,
}
