"""Templates for license detection: license names and excerpts from their published standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to match. Its ``key_phrases`` must appear verbatim; if there are none, the whole text must."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Every occurrence of these phrases is counted.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("lgpl", "Library General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("boost", "Boost Software License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("artistic", "Artistic License 2.0"),
    Template("cddl", "Common Development and Distribution License"),
    Template("eupl", "European Union Public Licence"),
    Template("odbl", "Open Database License"),
    Template("ofl", "SIL Open Font License"),
    Template("psf", "Python Software Foundation License"),
    Template("sspl", "Server Side Public License"),
    Template("busl", "Business Source License"),
    *(Template(label, f"GNU {label}") for label in ("agpl", "gpl", "lgpl")),
    *(
        Template(label, f"{label}{version}")
        for label in ("agpl", "gpl", "lgpl")
        for version in ("v2", "v3", " v2", " v3", "-2", "-3")
    ),
)

# Maps unversioned SPDX ids to labels where the two differ.
SPDX_FAMILIES = {"0bsd": "bsd", "bsl": "boost", "python": "psf"}


def _gnu_notice(label: str, work_type: str, name: str, version: str) -> Template:
    """Build a template for the standard GNU header, which varies only by work type, license name and version."""
    return Template(
        label,
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
        (name, "Free Software Foundation"),
    )


NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing",
        ("except in compliance", "apache.org/licenses"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("redistribution and use", "source and binary forms"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("permission to use", "with or without fee"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
        ("unencumbered software", "public domain"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("granted to anyone", "redistribute it freely"),
    ),
    _gnu_notice("gpl", "program", "GNU General Public License", "3"),
    _gnu_notice("lgpl", "library", "GNU Lesser General Public License", "2.1"),
    _gnu_notice("agpl", "program", "GNU Affero General Public License", "3"),
    Template(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3 or any later version published by the Free Software Foundation; with no "
        "Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.",
        ("modify this document", "invariant sections"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ("source code form", "copy of the MPL"),
    ),
    Template(
        "epl",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        ("accompanying materials", "eclipse.org/legal/epl"),
    ),
    Template(
        "apache",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the "
        "NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
        "licenses this file to You under the Apache License, Version 2.0",
        ("Apache Software Foundation", "contributor license agreements"),
    ),
    Template(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution. Neither the "
        "name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
        ("redistributions in binary form", "endorse or promote"),
    ),
    Template(
        "boost",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, "
        "execute, and transmit the Software, and to prepare derivative works of the Software",
        ("person or organization", "execute, and transmit"),
    ),
    Template(
        "cc0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide.",
        ("extent possible under law", "neighboring rights"),
    ),
)
