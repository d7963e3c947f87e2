"""Licence notices as they stand in files and readmes, none of them used in training, and sentences that are none."""

NOTICES = [
    ("MIT License\n\nCopyright (c) 2020 Ann Example", "MIT"),
    ("This project is licensed under the Apache License 2.0", "Apache"),
    ("Licensed under the 3-Clause BSD License", "BSD"),
    ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "GPL"),
    ("Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache"),
    ("This tool is free software under the GPL v3.", "GPL"),
    ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "BSD"),
    ("Licensed under the EUPL", "unknown"),
    ("The MIT License (MIT)", "MIT"),
    ("## License\n\nMIT License", "MIT"),
    ("This package is open-sourced software licensed under the MIT license.", "MIT"),
    ("Distributed under the MIT License. See LICENSE.txt for more information.", "MIT"),
    ("This code is released under the MIT license, feel free to use it.", "MIT"),
    ("All files in this folder are available under the MIT License.", "MIT"),
    ("// SPDX-License-Identifier: MIT", "MIT"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.", "Apache"),
    ("The library is distributed under the Apache License, version 2.0.", "Apache"),
    ("Released under the Apache 2.0 license.", "Apache"),
    ("/* Licensed to the public under the Apache License 2.0 */", "Apache"),
    ("# SPDX-License-Identifier: Apache-2.0", "Apache"),
    ("BSD 3-Clause License", "BSD"),
    ("BSD 2-Clause License\n\nCopyright (c) 2019, Bo Example", "BSD"),
    ("This module is released under the BSD license.", "BSD"),
    ("The scripts are made available under the BSD 2-Clause License.", "BSD"),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that", "BSD"),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007", "AGPL"),
    ("The server is licensed under the AGPL.", "AGPL"),
    ("You can use it under the terms of the AGPLv3.", "AGPL"),
    ("This program is licensed under the GNU Affero General Public License v3.0", "AGPL"),
    ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", "LGPL"),
    ("The bindings are licensed under the LGPL.", "LGPL"),
    ("The plug-in may be used under the terms of the GNU Lesser General Public License, version 3.", "LGPL"),
    ("Licensed under the GPLv2", "GPL"),
    ("This driver is released under the GPL.", "GPL"),
    ("It is distributed under the GNU General Public License version 2.", "GPL"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License", "GPL"),
    ("Mozilla Public License Version 2.0", "MPL"),
    ("The add-on is licensed under the Mozilla Public License 2.0.", "MPL"),
    ("This file is subject to the terms of the Mozilla Public License, v. 2.0.", "MPL"),
    ("Eclipse Public License - v 2.0", "EPL"),
    ("The editor is released under the Eclipse Public License.", "EPL"),
    ("ISC License\n\nCopyright (c) 2015 Cy Example", "ISC"),
    ("This helper is licensed under the ISC license.", "ISC"),
    ("The Unlicense", "Unlicense"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("The photographs are licensed under CC BY-SA 4.0.", "CC"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC"),
    ("Text is available under the Creative Commons Attribution-ShareAlike License.", "CC"),
    ("Creative Commons Attribution License", "CC"),
    ("The fonts are released under the Willowmere License, version 1.1.", "unknown"),
    ("This data set is licensed under the ODBL.", "unknown"),
    ("Distributed under the Stonebrook Software License, Version 1.0.", "unknown"),
    ("This project is licensed under the Harrowgate Public License.", "unknown"),
]

NO_NOTICES = [
    "The council issued a new gambling license to the operator last week",
    "Her driving license was renewed in May",
    "The restaurant lost its liquor license after the inspection",
    "You may obtain a copy of the License at the address below",
    "See the GNU General Public License for more details.",
    "A taxi license costs more in the capital than in the villages",
    "The ministry gave permission to build a bridge over the river",
    "He was fined for fishing without a license",
    "The broadcaster applied for a licence to send in the evening",
    "Students need permission from the dean to change courses",
    "The film was released under a different title abroad",
    "A pilot with a commercial license flew the plane",
    "The licensing office is closed on Mondays",
    "Hunters must show their license to the ranger",
    "The band took poetic license with the old song",
]
