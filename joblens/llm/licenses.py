"""Detect license mentions and notices in documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
)

from joblens.llm.batches import to_list_array, map_text_batches, to_struct_array
from joblens.llm.tables import with_fields
from joblens.llm.templates import TemplateAutomaton, extract_normalized_words

MENTION, NOTICE, TAG = "mention", "notice", "tag"

_MATCH_SCHEMA = (
    "struct<label:string,kind:string,first_word:long,last_word:long,fixed_words:long>"
)
_HALF_CONFIDENCE_WORDS = 3


@dataclass(frozen=True)
class LicenseTemplate:
    """A labeled license pattern. ``wording`` uses the template syntax of `joblens.llm.templates`."""

    label: str
    wording: str
    kind: str = NOTICE


MENTIONS = (
    LicenseTemplate("gpl", "GNU General Public License", MENTION),
    LicenseTemplate("apache", "Apache License", MENTION),
    LicenseTemplate("cc-by", "CC BY", MENTION),
    LicenseTemplate("mit", "MIT License", MENTION),
)

# Text of the standard notices and grants published with each license.
_LICENSED_UNDER = "<<licensed|released|distributed|published|available>> under [[the terms of]] [[the|a]]"
_CC_VERSION = (
    "<<2.0|2.5|3.0|4.0>> [[International|Unported|Generic]] [[License|Licence]]"
)
_GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License
    as published by the Free Software Foundation, [[either]] version {} [[of the License]]
    [[or (at your option) any later version]]"""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: [[1.]] Redistributions of source code must retain the [[above]] copyright
    notice, this list of conditions and the following disclaimer. [[2.]] Redistributions in binary form must reproduce
    the [[above]] copyright notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""
_CC_TERMS = {
    "SA": "<<ShareAlike|Share Alike>>",
    "NC": "<<NonCommercial|Non Commercial>>",
    "ND": "<<NoDerivatives|NoDerivs|No Derivatives>>",
}


def _build_cc_template(*terms: str) -> LicenseTemplate:
    short_name = "-".join(["CC-BY", *terms])
    expanded_terms = " ".join(_CC_TERMS[term] for term in terms)
    pattern = f"[[{_LICENSED_UNDER}]] <<{short_name}|Creative Commons Attribution {expanded_terms}>> {_CC_VERSION}"
    return LicenseTemplate(short_name.lower(), pattern)


NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        f"""{_LICENSED_UNDER} Apache [[Software]] License, [[Version|v]] <<2.0|v2.0>> [[(the "License");
        you may not use <<1-4>> except in compliance with the License]]""",
    ),
    LicenseTemplate(
        "gpl-2.0",
        f"{_LICENSED_UNDER} <<GNU General Public License|[[GNU]] GPL>> <<version 2|v2>>",
    ),
    LicenseTemplate(
        "gpl-3.0",
        f"{_LICENSED_UNDER} <<GNU General Public License|[[GNU]] GPL>> <<version 3|v3>>",
    ),
    LicenseTemplate("gpl-2.0", _GNU_GRANT.format("General", "2")),
    LicenseTemplate("gpl-3.0", _GNU_GRANT.format("General", "3")),
    LicenseTemplate(
        "lgpl", _GNU_GRANT.format("<<Lesser|Library>> General", "<<2|2.1|3>>")
    ),
    LicenseTemplate("agpl-3.0", _GNU_GRANT.format("Affero General", "3")),
    LicenseTemplate("mit", f"{_LICENSED_UNDER} MIT <<License|Licence>>"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this <<1-3>>
        [[and associated documentation files]] (the <<1-2>>), to deal in the <<1-2>> without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the <<1-2>> and to permit persons to whom the <<1-2>> <<is|are>> furnished to do so, subject to
        the following conditions""",
    ),
    LicenseTemplate(
        "bsd-2-clause", f"{_BSD_GRANT} THIS <<1-2>> IS PROVIDED [[BY <<1-12>>]] AS IS"
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD_GRANT} [[3.]] Neither the name of <<1-12>> nor the names of <<its|their>> contributors may be used to
        endorse or promote products derived from this <<1-2>> without specific prior written permission""",
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and [[/or]] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "is subject to the terms of the Mozilla Public License, <<v.|version>> 2.0",
    ),
    LicenseTemplate(
        "epl",
        f"[[made]] {_LICENSED_UNDER} Eclipse Public License [[Version|v.]] <<1.0|2.0|v1.0|v2.0>>",
    ),
    LicenseTemplate(
        "bsl-1.0", f"{_LICENSED_UNDER} Boost Software License, [[Version]] 1.0"
    ),
    LicenseTemplate(
        "odbl-1.0",
        f"[[made]] {_LICENSED_UNDER} [[Open Data Commons]] Open Database License [[(ODbL)]]",
    ),
    LicenseTemplate(
        "gfdl",
        """Permission is granted to copy, distribute and/or modify this <<1-3>> under the terms of the GNU Free
        Documentation License""",
    ),
    LicenseTemplate(
        "zlib",
        """Permission is granted to anyone to use this <<1-2>> for any purpose, including commercial applications, and
        to alter it and redistribute it freely, subject to the following restrictions""",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered <<1-2>> released into the public domain",
    ),
    LicenseTemplate("cc0", f"<<{_LICENSED_UNDER} CC0 [[1.0]]|CC0 1.0 Universal>>"),
    *(
        _build_cc_template(*terms.split())
        for terms in ("", "SA", "NC", "ND", "NC SA", "NC ND")
    ),
    LicenseTemplate(
        "all-rights-reserved", "[[Copyright <<1-10>>]] All rights reserved"
    ),
)

# SPDX identifier patterns used in source file headers, for licenses whose label differs from the identifier.
_SPDX_SPELLINGS = {
    "lgpl": "LGPL-<<2.0|2.1|3.0>>",
    "epl": "EPL-<<1.0|2.0>>",
    "gfdl": "GFDL-<<1.1|1.2|1.3>>",
    "cc0": "CC0-1.0",
    **{
        notice.label: f"{notice.label}-<<2.0|2.5|3.0|4.0>>"
        for notice in NOTICES
        if notice.label.startswith("cc-by")
    },
}
TAGS = tuple(
    LicenseTemplate(
        label,
        f"SPDX-License-Identifier: {_SPDX_SPELLINGS.get(label, label)} [[only|or-later]]",
        TAG,
    )
    for label in sorted({notice.label for notice in NOTICES} - {"all-rights-reserved"})
)
TEMPLATES = MENTIONS + NOTICES + TAGS


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Match ``templates`` against the full, untruncated ``text`` of each row and add the following columns.

    - ``n_words``: the word count, where a word is a run of ASCII letters, digits and non-ASCII characters.
    - ``matches``: the matches in text order, each with its label, kind, zero-based first and last word index, and
      the number of words matched by template literals. Matches from different templates may overlap.
    - ``labels``: the distinct labels, sorted.
    - ``score``: 0 if nothing matches, approaching 1 as the highest literal word count of any match grows.

    Null or empty texts have no words and no matches, and duplicate rows get identical results. Existing columns
    with these names are overwritten, other columns of any type pass through, and empty input gives empty output.
    """
    automaton = TemplateAutomaton([template.wording for template in templates])
    labels = pa.array([template.label for template in templates], pa.string())
    kinds = pa.array([template.kind for template in templates], pa.string())

    def scan_batch(texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        match_fields = automaton.find(words)
        match_counts = np.bincount(match_fields.pop("text"), minlength=len(texts))
        template_ids = match_fields.pop("template")
        matches = to_struct_array(
            label=labels.take(template_ids),
            kind=kinds.take(template_ids),
            **match_fields,
        )
        return to_struct_array(
            n_words=words.counts, matches=to_list_array(matches, match_counts)
        )

    scanned = with_fields(
        documents,
        map_text_batches(
            "text", f"n_words long, matches array<{_MATCH_SCHEMA}>", lambda: scan_batch
        ),
    )
    max_fixed_words = coalesce(array_max("matches.fixed_words"), lit(0))
    score = max_fixed_words / (max_fixed_words + _HALF_CONFIDENCE_WORDS)
    return with_fields(
        scanned,
        struct(
            get_distinct_labels(col("matches")).alias("labels"), score.alias("score")
        ),
    )


def get_distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))
