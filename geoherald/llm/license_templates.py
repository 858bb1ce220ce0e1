"""Names and standard notices of common licenses, as published by the license stewards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text to match. A span must score at least ``min_score``; 1 requires a word-for-word match."""

    name: str
    label: str
    text: str
    min_score: float = 1.0


BASE_PHRASES = (
    Template("mit_name", "mit", "MIT License"),
    Template("apache_name", "apache", "Apache License"),
    Template("gpl_name", "gpl", "General Public License"),
)

OTHER_PHRASES = (
    Template("lgpl_name", "lgpl", "Lesser General Public License"),
    Template("agpl_name", "agpl", "Affero General Public License"),
    Template("mpl_name", "mpl", "Mozilla Public License"),
    Template("bsd_2_name", "bsd", "BSD 2-Clause"),
    Template("bsd_3_name", "bsd", "BSD 3-Clause"),
    Template("mit_identifier", "mit", "SPDX-License-Identifier: MIT"),
    Template("apache_identifier", "apache", "SPDX-License-Identifier: Apache-2.0"),
    Template("gpl_identifier", "gpl", "SPDX-License-Identifier: GPL"),
    Template("cc_by_code", "cc-by", "CC BY 4.0"),
    Template("cc_by_name", "cc-by", "Creative Commons Attribution 4.0"),
    Template("cc_by_sa_code", "cc-by-sa", "CC BY-SA"),
    Template("cc_by_sa_name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc_by_nc_code", "cc-by-nc", "CC BY-NC"),
    Template("cc_by_nc_name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc_by_nd_code", "cc-by-nd", "CC BY-ND"),
    Template("cc0_name", "cc0", "CC0 1.0 Universal"),
    Template("rights_reserved", "all-rights-reserved", "All rights reserved"),
)

NOTICES = (
    Template(
        "mit_grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions",
        0.7,
    ),
    Template(
        "apache_header",
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    Template(
        "gpl_header",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
        0.7,
    ),
    Template(
        "bsd_grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,"
        " this list of conditions and the following disclaimer.",
        0.7,
    ),
    Template(
        "isc_grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.7,
    ),
    Template(
        "mpl_header",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at",
        0.7,
    ),
    Template(
        "unlicense_grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

TEMPLATES = BASE_PHRASES + OTHER_PHRASES + NOTICES
