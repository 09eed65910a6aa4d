"""Training data for the licence classifier: standard notices for each licence family, and hard negatives."""

# Phrases taken from the public licence texts and from the notices recommended by their stewards.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Distributed under the terms of the GNU GPL.",
        "Licensed under GPLv2.",
        "Licensed under GPLv3.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Distributed under the terms of the GNU LGPL.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Distributed under the terms of the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Available under the Creative Commons Attribution License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-Share Alike License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Available under the Creative Commons Attribution-NonCommercial-ShareAlike License.",
        "Available under the Creative Commons Attribution-NonCommercial-NoDerivatives License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "SPDX-License-Identifier: CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work is marked with CC0 1.0 Universal.",
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Standard boilerplate with a fictional licence name, so the model learns that boilerplate alone implies no family.
OTHER_LICENSES = (
    "Released under the Example License.",
    "This project is licensed under the terms of the Example license.",
    "SPDX-License-Identifier: Example",
    "SPDX-License-Identifier: Example-1.0",
    "SPDX-License-Identifier: Example-1.0-or-later",
    "Licensed under Example 1.0.",
    "Licensed under the Example License, Version 1.0.",
    "Licensed under the Example Public License, version 1.",
    "Distributed under the Example 1.0 license.",
    "Distributed under the terms of the Example Software License.",
    "You may obtain a copy of the License at http://www.example.org/licenses/LICENSE-1.0",
    "Use of this source code is governed by the Example license.",
    "This Source Code Form is subject to the terms of the Example Public License, v. 1.0.",
    "This program and the accompanying materials are made available under the terms of the Example Public License.",
    "This work is licensed under a Sample 1.0 International License.",
)

# Synthetic everyday sentences that share vocabulary with the notices but grant no licence.
HARD_NEGATIVES = (
    "She renewed her driving license at the public office.",
    "The bar is licensed to sell wine under the new rules.",
    "The general public was not told about the terms of the deal.",
    "He studied at MIT and released a paper under his own name.",
    "The Apache helicopter flew under the bridge.",
    "Version 2.0 of the software was released and distributed free of charge.",
    "All seats are reserved, and human rights are not.",
    "The House of Commons praised her creative work.",
    "This work is available in the public library.",
    "Er kam mit dem Zug und fuhr mit uns weiter.",
    "You may obtain a copy of the program at the door.",
    "Mozilla published the source code of a new international version.",
    "Smoking is strictly prohibited without written permission.",
    "The gnu is an antelope whose domain is the open plain.",
)
