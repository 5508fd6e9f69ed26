"""Default phrases and templates for license detection."""

# License labels by phrase. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Templates by label: common license names, sentences from their notices, and SPDX tags that the names don't match.
TEMPLATES = {
    "agpl": ["Affero General Public License", "SPDX-License-Identifier: AGPL"],
    "apache": [
        "Apache License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "bsd": [
        "BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "cc-by": ["Creative Commons Attribution", "Licensed under CC BY"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial", "CC BY-NC"],
    "cc-by-nd": ["Creative Commons Attribution-NoDerivatives", "CC BY-ND"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike", "CC BY-SA"],
    "gpl": [
        "GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": [
        "the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "mpl": ["Mozilla Public License", "SPDX-License-Identifier: MPL"],
    "public-domain": [
        "CC0 Public Domain",
        "SPDX-License-Identifier: CC0",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ],
    "reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form or by any means without the prior "
        "written permission of the publisher.",
    ],
}
