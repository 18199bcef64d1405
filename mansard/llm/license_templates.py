"""Default templates for the licence scanner."""

from mansard.llm.kernels.licenses import Template

# Short phrases that name a licence. The corpus report counts every occurrence.
BASE_PHRASES = (
    Template("mit phrase", "mit", "under the MIT License"),
    Template("apache-2 phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

# Names, standard notices and opening grants of common public licences, in their official wording.
NOTICES = (
    Template("gpl-2 name", "gpl-2", "GNU General Public License, version 2"),
    Template("gpl-3 name", "gpl-3", "GNU General Public License, version 3"),
    Template("lgpl name", "lgpl", "GNU Lesser General Public License"),
    Template("agpl name", "agpl", "GNU Affero General Public License"),
    Template("gfdl name", "gfdl", "GNU Free Documentation License"),
    Template("cc-by-sa code", "cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa name", "cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc name", "cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by name", "cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc0 name", "cc0", "CC0 1.0 Universal"),
    Template("reservation", "all-rights-reserved", "All rights reserved"),
    Template(
        "mit grant",
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    Template(
        "apache-2 notice",
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    Template(
        "bsd grant",
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    Template(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    *(
        Template(
            f"gpl-{version} notice",
            f"gpl-{version}",
            f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the GNU General Public License as published by the Free Software Foundation,
            either version {version} of the License, or (at your option) any later version.""",
        )
        for version in (2, 3)
    ),
    Template(
        "mpl-2 notice",
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense dedication",
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICES)
