"""Notices by which files state their licence, and what a scan must find of them.

Each entry is ``(label, notice, mandatory phrases)``.  A notice counts only where
all its mandatory phrases stand in their places.
"""

#: Short phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ["permission is hereby granted free of charge", "deal in the software without restriction"],
    ),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        ["www apache org licenses license 2 0"],
    ),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
        ["gnu general public license"],
    ),
    (
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        ["gnu lesser general public license"],
    ),
    (
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
        ["gnu affero general public license"],
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice",
        ["redistribution and use in source and binary forms"],
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ["distribute this software for any purpose with or without fee"],
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["mozilla public license"],
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ["unencumbered software", "public domain"],
    ),
    ("cc0", "licensed under CC0 1.0", ["cc0 1 0"]),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal", ["cc0 1 0 universal"]),
    ("cc-by", "licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-nc", "licensed under CC BY-NC 4.0", ["cc by nc 4 0"]),
    ("cc-by-nd", "licensed under CC BY-ND 4.0", ["cc by nd"]),
    ("cc-by-nc-sa", "licensed under CC BY-NC-SA 4.0", ["cc by nc sa"]),
    ("cc-by-nc-nd", "licensed under CC BY-NC-ND 4.0", ["cc by nc nd"]),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ["creative commons attribution 4 0"],
    ),
    (
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ["creative commons attribution sharealike"],
    ),
    (
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ["creative commons attribution noncommercial 4 0"],
    ),
]
