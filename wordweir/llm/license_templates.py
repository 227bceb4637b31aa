"""Default templates for license scanning, as mappings from template text to label."""

# Phrases that determine a label wherever they appear.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Commonly cited license names.
LICENSE_NAMES = {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1.0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "gnu free documentation license": "gfdl",
    "apache license": "apache",
    "artistic license": "artistic",
    "bsd license": "bsd",
    "mit license": "mit",
    "mozilla public license": "mpl",
}

# Standard notices that these licenses ask authors to include in a work.
NOTICES = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions""": "mit",
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0""": "apache",
    """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
    "License"); you may not use this file except in compliance with the License. You may obtain a
    copy of the License at""": "mpl",
    """Permission is granted to copy, distribute and/or modify this document under the terms of the
    GNU Free Documentation License, Version 1.3 or any later version published by the Free Software
    Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover
    Texts""": "gfdl",
    """To the extent possible under law, the author(s) have dedicated all copyright and related and
    neighboring rights to this software to the public domain worldwide""": "cc0",
    """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following
    disclaimer""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies""": "isc",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU General Public License as published by the Free Software Foundation, either version 3
    of the License, or (at your option) any later version""": "gpl",
    """This library is free software; you can redistribute it and/or modify it under the terms of
    the GNU Lesser General Public License as published by the Free Software Foundation; either
    version 2.1 of the License, or (at your option) any later version""": "lgpl",
    """This program is free software: you can redistribute it and/or modify it under the terms of
    the GNU Affero General Public License as published by the Free Software Foundation, either
    version 3 of the License, or (at your option) any later version""": "agpl",
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
    copy of the MPL was not distributed with this file, You can obtain one at""": "mpl",
    """This is free and unencumbered software released into the public domain. Anyone is free to
    copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means""": "unlicense",
}

# Excerpts from the full license texts, each unique to one license.
PASSAGES = {
    """Grant of Copyright License. Subject to the terms and conditions of this License, each
    Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free,
    irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display,
    publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or
    Object form""": "apache",
    """The intent of this document is to state the conditions under which a Package may be copied,
    such that the Copyright Holder maintains some semblance of artistic control over the development
    of the package, while giving the users of the package the right to use and distribute the
    Package in a more-or-less customary fashion, plus the right to make reasonable
    modifications""": "artistic",
    """To the greatest extent permitted by, but not in contravention of, applicable law, Affirmer
    hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and
    surrenders all of Affirmer's Copyright and Related Rights and associated claims and causes of
    action, whether now known or unknown""": "cc0",
    """The purpose of this License is to make a manual, textbook, or other functional and useful
    document "free" in the sense of freedom: to assure everyone the effective freedom to copy and
    redistribute it, with or without modifying it, either commercially or
    noncommercially""": "gfdl",
    """This version of the GNU Lesser General Public License incorporates the terms and conditions
    of version 3 of the GNU General Public License, supplemented by the additional permissions
    listed below""": "lgpl",
}

TEMPLATES = KEY_PHRASES | LICENSE_NAMES | NOTICES | PASSAGES
