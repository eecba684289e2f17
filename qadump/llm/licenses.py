"""Licence statements in documents, recognised sentence by sentence.

Each normalised sentence that is known from licence texts gets its identifiers.  The identifiers
of a document, in order, are then matched against rules: a full licence text first, a mere
mention last.  What one rule has matched is not matched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qadump.llm.tables import text_table

#: Every known sentence has one of these, in lower case and wherever its lines are wrapped.
KEYWORDS = r"licen|permission|redistribut|provided|endorse|copyright|domain|spdx|creative|attribution|gpl|\bmpl\b|cc0|cc[\W_]+by"

#: An SPDX line is a sentence of its own.
_SPDX_LINE = r"spdx[\W_]+licen[cs]e[\W_]+identifier[\W_]*[^\n]*"
#: How else a version is written outside SPDX lines: "v2", "v. 2.0", "ver 2", "GPLv2" and "GPL-2.0".
_VERSION = r"(?:\b|(?<=gpl))v(?:er(?:sion)?)?[.\s]*(?=\d)|(?<=\b[al]?gpl|\bmpl)-(?=\d)"
#: An SPDX line may join several licences.
_SPDX = r"spdx licen[cs]e identifier (?:[\w.]+ )*?"


def _gpl(name: str, version: str) -> str:
    """The licence's name and then its version, with no other licence's name between them."""
    other = r"\b(?:apache|mozilla|mpl|gnu lesser|gnu library|lgpl|gnu affero|agpl)"
    return rf"{name}(?:(?!version {version}\b|{other}).)*+version {version}\b"


#: Known sentences: identifier, and a pattern for the sentence in lower case, where everything
#: but letters, digits and dots is one space and versions are "version 2".  A sentence has the identifiers of all that are found.
SENTENCES = {
    "SPDX_MIT": _SPDX + r"mit\b",
    "SPDX_APACHE2": _SPDX + r"apache 2.0",
    "SPDX_GPL2": _SPDX + r"gpl 2.0",
    "SPDX_GPL3": _SPDX + r"gpl 3.0",
    "SPDX_BSD2": _SPDX + r"bsd 2 clause",
    "SPDX_BSD3": _SPDX + r"bsd 3 clause",
    "SPDX_ISC": _SPDX + r"isc\b",
    "SPDX_MPL2": _SPDX + r"mpl 2.0",
    "SPDX_EPL2": _SPDX + r"epl 2.0",
    "SPDX_UNLICENSE": _SPDX + r"unlicense\b",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"above copyright notice and this permission notice .*shall be included",
    "ISC_GRANT": r"permission to use copy modify and or distribute this software for any purpose",
    "SOFTWARE_AS_IS": r"the software is provided as is",
    "BSD_GRANT": r"redistribution and use in source and binary forms",
    "BSD_SOURCE": r"redistributions of source code must retain",
    "BSD_BINARY": r"redistributions in binary form must reproduce",
    "BSD_NAME": r"neither the name .* may be used to endorse or promote",
    "BSD_AS_IS": r"this software is provided by the .* as is",
    "APACHE2_NAME": r"apache licen[cs]e (version )?2\b|apache (version )?2(\.0)? licen[cs]e",
    "APACHE2_COMPLY": r"you may not use this file except in compliance with the licen[cs]e",
    "APACHE2_AS_IS": r"distributed under the licen[cs]e is distributed on an as is basis",
    "AGPL3_NAME": r"gnu affero general public licen[cs]e|\bagpl\b",
    "LGPL_NAME": r"gnu (lesser|library) general public licen[cs]e|\blgpl\b",
    "GPL2_NAME": _gpl(r"(?:gnu general public licen[cs]e|\bgpl)", "2"),
    "GPL3_NAME": _gpl(r"(?:gnu general public licen[cs]e|\bgpl)", "3"),
    "GPL_NAME": rf"gnu general public licen[cs]e(?!{_gpl('', '[23]')})",
    "MPL2_NAME": r"mozilla public licen[cs]e (version )?2.0|\bmpl version 2",
    "EPL2_NAME": r"eclipse public licen[cs]e (version )?2.0",
    "CC0_NAME": r"\bcc0\b|creative commons zero",
    "CC_BY_NC_ND_NAME": r"\bcc by nc nd\b|attribution noncommercial noderiv",
    "CC_BY_NC_SA_NAME": r"\bcc by nc sa\b|attribution noncommercial sharealike",
    "CC_BY_NC_NAME": r"\bcc by nc\b(?! (?:nd|sa)\b)|attribution noncommercial(?! (?:noderiv|sharealike))",
    "CC_BY_ND_NAME": r"\bcc by nd\b|attribution noderiv",
    "CC_BY_SA_NAME": r"\bcc by sa\b|attribution sharealike",
    "CC_BY_NAME": r"\bcc by\b(?! (?:nc|nd|sa)\b)|creative commons attribution(?! (?:noncommercial|noderiv|sharealike))",
    "MIT_NAME": r"\bmit licen[cs]e",
    "BSD2_NAME": r"\b(?:2 clause|simplified) bsd licen[cs]e|\bbsd 2 clause licen[cs]e",
    "BSD3_NAME": r"\b(?:3 clause|new|revised|modified) bsd licen[cs]e|\bbsd 3 clause licen[cs]e",
    "BSD_NAME_ONLY": r"(?<!clause |simplified |new |revised |modified )\bbsd licen[cs]e",
    "PUBLIC_DOMAIN": r"released into the public domain|dedicated to the public domain",
    "RIGHTS_RESERVED": r"copyright .*all rights reserved",
}

_ANY = r"(?:\w+ )*?"
#: Rules in the order in which they are tried: licence, and a pattern for the identifiers.
RULES = [
    ("MIT", f"MIT_GRANT {_ANY}MIT_NOTICE {_ANY}SOFTWARE_AS_IS "),
    ("ISC", f"ISC_GRANT {_ANY}SOFTWARE_AS_IS "),
    ("BSD-3-Clause", f"BSD_GRANT {_ANY}BSD_SOURCE {_ANY}BSD_BINARY {_ANY}BSD_NAME {_ANY}BSD_AS_IS "),
    ("BSD-2-Clause", f"BSD_GRANT {_ANY}BSD_SOURCE {_ANY}BSD_BINARY {_ANY}BSD_AS_IS "),
    ("Apache-2.0", f"APACHE2_NAME {_ANY}APACHE2_COMPLY (?:{_ANY}APACHE2_AS_IS )?"),
    ("MIT", "(?:SPDX_MIT|MIT_NAME|MIT_GRANT) "),
    ("Apache-2.0", "(?:SPDX_APACHE2|APACHE2_NAME) "),
    ("BSD-2-Clause", "(?:SPDX_BSD2|BSD2_NAME) "),
    ("BSD-3-Clause", "(?:SPDX_BSD3|BSD3_NAME) "),
    ("BSD", "(?:BSD_NAME_ONLY|BSD_GRANT) "),
    ("ISC", "(?:SPDX_ISC|ISC_GRANT) "),
    ("AGPL-3.0", "AGPL3_NAME "),
    ("LGPL", "LGPL_NAME "),
    ("GPL-2.0", "(?:SPDX_GPL2|GPL2_NAME) "),
    ("GPL-3.0", "(?:SPDX_GPL3|GPL3_NAME) "),
    ("GPL", "GPL_NAME "),
    ("MPL-2.0", "(?:SPDX_MPL2|MPL2_NAME) "),
    ("EPL-2.0", "(?:SPDX_EPL2|EPL2_NAME) "),
    ("Unlicense", "SPDX_UNLICENSE "),
    ("CC0-1.0", "CC0_NAME "),
    ("CC-BY-NC-ND", "CC_BY_NC_ND_NAME "),
    ("CC-BY-NC-SA", "CC_BY_NC_SA_NAME "),
    ("CC-BY-NC", "CC_BY_NC_NAME "),
    ("CC-BY-ND", "CC_BY_ND_NAME "),
    ("CC-BY-SA", "CC_BY_SA_NAME "),
    ("CC-BY", "CC_BY_NAME "),
    ("Public-Domain", "PUBLIC_DOMAIN "),
    ("Proprietary", "RIGHTS_RESERVED "),
]


def _identifiers(sentence: Column) -> Column:
    """The identifiers of a sentence; reserved rights count only where no licence is named."""
    plain = F.when(sentence.startswith("spdx"), sentence).otherwise(F.regexp_replace(sentence, _VERSION, " version "))
    bare = F.regexp_replace(plain, r"[^\p{L}\p{N}.]+", " ")
    found = F.transform(F.array(bare), lambda s: F.array_compact(F.array(
        *[F.when(s.rlike(pattern), F.lit(name)) for name, pattern in SENTENCES.items()])))
    return F.transform(found, lambda f: F.when(F.size(f) > 1, F.array_remove(f, "RIGHTS_RESERVED")).otherwise(f))[0]


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, sentences, licenses`` for every row of ``documents``.

    ``sentences`` lists the identifiers of the document's licence sentences in order, and
    ``licenses`` the licences that the rules find in them, each once.  A sentence ends at a
    full stop (but not that of "v. 2" or "ver. 2"), an exclamation or question mark before white space, or at an empty line, so
    that wrapped lines stay together; an SPDX line is one by itself.  Both lists are empty for an empty or NULL text.  Other
    columns are ignored.
    """
    lower = F.lower(F.coalesce(F.col("text"), F.lit("")))
    apart = F.regexp_replace(lower, f"({_SPDX_LINE})", "\n\n$1\n\n")
    sentences = F.filter(F.split(apart, r"(?<=[.!?])(?<!\bv\.|\bver\.)\s+|\n\s*\n"), lambda s: s.rlike(KEYWORDS))
    found = documents.select(F.col("doc_id").cast("long"), F.when(lower.rlike(KEYWORDS), F.flatten(
        F.transform(sentences, _identifiers))).otherwise(F.array().cast("array<string>")).alias("sentences"))

    # Each rule takes what it matches out of the identifiers that are left.
    start = F.struct(F.concat(F.array_join("sentences", " "), F.lit(" ")).alias("left"),
                     F.array().cast("array<string>").alias("licenses"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(rf"(?<!\S){pattern}").alias("pattern")) for name, pattern in RULES])
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.regexp_like(state["left"], rule["pattern"]),
        F.struct(F.regexp_replace(state["left"], rule["pattern"], F.lit("")).alias("left"),
                 F.array_append(state["licenses"], rule["name"]).alias("licenses"))).otherwise(state))["licenses"]
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, F.array_distinct(matched)).otherwise(
        F.array().cast("array<string>")).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements of all documents."""
    return find_licenses(text_table(spark, folder, "documents"))
