"""Phrases and templates for license detection, mapped to their license labels."""

# Matched as consecutive words.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Public license names and sentences from their standard notices. Matched when a text block contains
# nearly all of their words. At the default threshold, templates under ten words require every word.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Apache License, Version 2.0": "apache-2.0",
    "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
    (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ): "apache-2.0",
    "BSD 2-Clause License": "bsd",
    "BSD 3-Clause License": "bsd",
    (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ): "bsd",
    "Creative Commons Attribution": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "GNU Free Documentation License": "gfdl",
    "GNU General Public License": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation"
    ): "gpl",
    (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted"
    ): "isc",
    "GNU Lesser General Public License": "lgpl",
    "Distributed under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ): "mit",
    "Mozilla Public License 2.0": "mpl-2.0",
    "This is free and unencumbered software released into the public domain.": "unlicense",
}
