"""The usual notices give their own label alone, however they are wrapped. The lines around them are made up."""

import textwrap

import pytest

from intentarena.llm import licenses

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
NOTICES = {
    GNU.format("General Public License", 2): "gpl-2",
    GNU.format("General Public License", 3): "gpl-3",
    GNU.format("Lesser General Public License", "2.1"): "lgpl",
    GNU.format("Lesser General Public License", 3): "lgpl",
    GNU.format("Library General Public License", 2): "lgpl",
    GNU.format("Affero General Public License", 3): "agpl-3",
    "It is free software under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": "gpl-2",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice": "isc",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions": "bsd",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance": "apache-2",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2",
    "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2,mit",
    "SPDX-License-Identifier: EPL-2.0": "",
}
VARIANTS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
for short, name in VARIANTS.items():
    # The exact phrase "cc by nc" always gives its label too.
    NOTICES[f"This work is licensed under CC {short} 4.0."] = ("cc-by-nc," if short.startswith("BY-NC-") else "") + f"cc-{short.lower()}"
    NOTICES[f"This work is licensed under a Creative Commons {name} 4.0 International License."] = f"cc-{short.lower()}"


@pytest.mark.parametrize("mark", ["", " * ", "# "])
def test_notices_give_their_own_label(spark, mark):
    around = "Some words about a program that stand before the notice and after it."
    texts = [textwrap.fill(f"{around} {notice} {around}", 72, initial_indent=mark, subsequent_indent=mark) if "SPDX" not in notice else f"{mark}{notice}\n{around}" for notice in NOTICES]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert {notice: found[n] for n, notice in enumerate(NOTICES)} == NOTICES
