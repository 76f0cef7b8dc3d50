"""License notice templates and hard negatives for the license classifier."""

# Standard short notices and opening passages for each license family, in their official wording.
LICENSE_NOTICES: dict[str, tuple[str, ...]] = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Public domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "Proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
}

# Names commonly used to refer to the licenses in each family.
LICENSE_NAMES: dict[str, tuple[str, ...]] = {
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "MIT": ("the MIT License",),
    "MPL": ("the Mozilla Public License 2.0", "the MPL 2.0"),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 License",
    ),
    "Public domain": ("CC0 1.0 Universal", "the Unlicense"),
}

# License grant sentences, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Available under {}.",
)

# Synthetic sentences that share vocabulary with license notices but name no known license.
HARD_NEGATIVES = (
    "You need a valid license to rent a car.",
    "The restaurant is licensed to sell wine.",
    "She studied at MIT and later taught there.",
    "The Apache server was restarted after version 2.0 came out.",
    "The general public was not told.",
    "All seats are reserved for members.",
    "Human rights belong to all people.",
    "The suspect was released under supervision.",
    "This work is about free software and its foundation.",
    "A gnu is a large antelope.",
    "Mozilla published a new version of its browser.",
    "The domain is open to the public.",
    "Creative people meet on the commons.",
    "Permission to land was granted.",
    "The file is available under the second menu.",
    "Please cc me when the documentation files are distributed.",
    *(
        grant.format(f"the {name} License")
        for grant in GRANT_TEMPLATES
        for name in ("Acme", "Harbour Town")
    ),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *(
        (family, notice)
        for family, notices in LICENSE_NOTICES.items()
        for notice in notices
    ),
    *(
        (family, grant.format(name))
        for family, names in LICENSE_NAMES.items()
        for name in names
        for grant in GRANT_TEMPLATES
    ),
)
