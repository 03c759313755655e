"""License notice templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A standard license notice. Phrases in double braces are required; other words may differ."""

    label: str
    text: str


# Maps license name phrases to license labels.
NAMING_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The opening words of each license's official notice, plus common short forms.
NOTICES = (
    Template(
        "agpl",
        "under the terms of the {{GNU Affero General Public License}} as published by the",
    ),
    Template("agpl", "{{SPDX-License-Identifier: AGPL}}"),
    Template("apache", "Licensed under the {{Apache License}}, Version 2.0"),
    Template(
        "apache",
        "You may obtain a copy of the License at http://www.{{apache.org/licenses}}/LICENSE-2.0",
    ),
    Template("apache", "{{SPDX-License-Identifier: Apache}}"),
    Template(
        "bsd",
        "{{Redistribution and use}} in source and binary forms, with or without modification, {{are permitted}} "
        "provided that the following conditions are met",
    ),
    Template("bsd", "{{SPDX-License-Identifier: BSD}}"),
    Template("bsl", "Distributed under the {{Boost Software License}}, Version 1.0"),
    Template("cc-by", "Licensed under {{CC BY}} 4.0"),
    Template(
        "cc-by",
        "This work is licensed under a {{Creative Commons Attribution}} 4.0 International License",
    ),
    Template("cc-by-nc", "Licensed under {{CC BY-NC}} 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a Creative Commons {{Attribution-NonCommercial}} 4.0",
    ),
    Template("cc-by-nd", "Licensed under {{CC BY-ND}} 4.0"),
    Template("cc-by-sa", "Licensed under {{CC BY-SA}} 4.0"),
    Template(
        "cc-by-sa", "licensed under a Creative Commons {{Attribution-ShareAlike}} 4.0"
    ),
    Template("cc0", "{{CC0 1.0}} Universal Public Domain Dedication"),
    Template("epl", "made available under the terms of the {{Eclipse Public License}}"),
    Template(
        "gpl",
        "This work is licensed under the {{GNU General Public License}}, version 3",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{{GNU General Public}} License as published by the Free Software Foundation",
    ),
    Template("gpl", "{{SPDX-License-Identifier: GPL}}"),
    Template(
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any purpose "
        "{{with or without fee}} is hereby granted",
    ),
    Template(
        "lgpl",
        "under the terms of the {{GNU Lesser General Public License}} as published by the",
    ),
    Template("lgpl", "{{SPDX-License-Identifier: LGPL}}"),
    Template("mit", "Released under the {{MIT License}}"),
    Template(
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {{without restriction}}',
    ),
    Template("mit", "{{SPDX-License-Identifier: MIT}}"),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. 2.0",
    ),
    Template("mpl", "{{SPDX-License-Identifier: MPL}}"),
    Template(
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}",
    ),
)
