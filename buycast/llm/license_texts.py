"""Name phrases and notice templates for detecting common licenses."""

# (label, phrase) pairs that name a license explicitly.
LICENSE_NAME_PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# (label, text) pairs for standard one-line notices and the opening grant clauses of licenses.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("lgpl", "under the terms of the GNU Lesser General Public License"),
    ("agpl", "under the terms of the GNU Affero General Public License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Licensed under a Creative Commons Attribution-NoDerivatives License"),
    ("all-rights-reserved", "All rights reserved"),
)
