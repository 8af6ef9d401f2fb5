"""Notices and standard passages used to detect common licenses.

Each entry pairs a license identifier (SPDX where available) with one published notice or excerpt.
"""

LICENSE_TEMPLATES = (
    ("AGPL-3.0", "under the GNU Affero General Public License, version 3"),
    (
        "AGPL-3.0",
        "GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-SA-4.0", "under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    (
        "GPL-2.0",
        "the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
    ),
    ("GPL-3.0", "GNU General Public License, version 3"),
    (
        "GPL-3.0",
        "the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    ("LGPL-3.0", "under the GNU Lesser General Public License, version 3"),
    (
        "LGPL-3.0",
        "GNU Lesser General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ),
    ("MIT", "under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Proprietary", "All rights reserved"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
