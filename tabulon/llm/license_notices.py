"""Short notices and the paragraphs of short licences, by SPDX identifier."""

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution.")

NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [
        "Released under the BSD 2-Clause License.",
        _BSD_CONDITIONS,
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        _BSD_CONDITIONS + " Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ],
    "MPL-1.1": [
        "Released under the Mozilla Public License, version 1.1.",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use "
        "this file except in compliance with the License.",
    ],
    "MPL-2.0": [
        "Released under the Mozilla Public License, version 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}

#: Licences of the GNU family: name, identifier and versions.
_GNU = [
    ("General", "GPL", ["1", "2", "3"]),
    ("Lesser General", "LGPL", ["2.1", "3"]),
    ("Library General", "LGPL", ["2"]),
    ("Affero General", "AGPL", ["3"]),
]
for _name, _id, _versions in _GNU:
    for _version in _versions:
        NOTICES[f"{_id}-{_version if '.' in _version else _version + '.0'}"] = [
            f"This work is licensed under the GNU {_name} Public License, version {_version}.",
            f"Released under the GNU {_name} Public License, version {_version}.",
            f"Released under the GNU {_name} Public License v{_version}.",
            f"Released under the GNU {_name} Public License ({_id}) version {_version}.",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} "
            f"Public License as published by the Free Software Foundation, either version {_version} of the License, or (at "
            "your option) any later version.",
        ]

# Without a version, any that was published may be chosen.
NOTICES["GPL-1.0-or-later"] = ["Released under the GNU General Public License."]
NOTICES["LGPL-2.0-or-later"] = ["Released under the GNU Lesser General Public License."]
NOTICES["AGPL-3.0"].append("Released under the GNU Affero General Public License.")

#: Creative Commons licences by identifier, and their names.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _id, _name in _COMMONS.items():
    for _version, _kind in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        NOTICES[f"CC-{_id}-{_version}"] = [
            f"Licensed under CC {_id} {_version}.",
            f"This work is licensed under a Creative Commons {_name} {_version} {_kind} License.",
        ]
