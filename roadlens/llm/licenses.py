"""License notices in texts, by diagonal voting.

Templates are word sequences: short phrases, and passages or whole texts of well-known licenses. Spark joins the hash
of every few neighbouring words of every text to the places of those words in the templates. A match votes for its
diagonal: the place in the text less the place in the template. Words of a template that stand together in a text vote
for one diagonal, and a word put in or left out moves the votes to one nearby. So votes of neighbouring diagonals are
taken together, and a span is accepted for the longest part of the template whose words follow each other in the text.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.hashing import PLAIN_WORDS, hash_words, rolling_hashes, row_blocks, utf8_parts

#: Phrases that count only when complete, and their labels.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
#: Passages of license notices by label.
NOTICES = {
    "agpl": (
        "licensed under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        "Licensed under the Apache License",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "cc": ("licensed under CC BY", "licensed under a Creative Commons Attribution"),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",),
    "gpl": (
        "licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "lgpl": (
        "licensed under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
#: Words that are hashed together, and how many for templates of more than LONG words, where pairs would match too often.
PAIR, LONG_GRAM, LONG = 2, 5, 60
#: Templates of at most so many words in all (about 10 MB) are sent to every task; longer ones are shuffled.
MOST_SENT = 100_000
#: The share of a notice's grams that a span must have in order.
LEAST_SHARE = 0.6


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of rows: first and last row, the word hashes, where each row's begin."""
    offsets, data = utf8_parts(texts)
    for first, last in row_blocks(offsets):
        words = hash_words(data, offsets[first : last + 1], PLAIN_WORDS)
        yield first, last, words.hashes, words.bounds


def template_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, tuple[str, ...]]) -> tuple[DataFrame, list[int]]:
    """(gram, template, label, place, grams, size, drift, exact): every few neighbouring words of each template; and the sizes.

    `drift` is how many words more or less than the template a span may have: three, and one in ten.
    """
    templates = [(label, text, True) for label, text in phrases.items()]
    templates += [(label, text, False) for label, texts in notices.items() for text in texts]
    rows = []
    for number, (label, text, exact) in enumerate(templates):
        words = np.concatenate([w for _, _, w, _ in word_hashes(pa.array([text]))])
        if len(words) < 2:
            raise ValueError(f"a template needs two words: {label}")
        size = LONG_GRAM if len(words) > LONG and not exact else PAIR
        grams = rolling_hashes(words, size).view(np.int64).tolist()
        rows += [(gram, number, label, place, len(grams), size, 0 if exact else 3 + len(words) // 10, exact) for place, gram in enumerate(grams)]
    places = spark.createDataFrame(rows, "gram long, template int, label string, place int, grams int, size int, drift int, exact boolean")
    return F.broadcast(places) if len(rows) <= MOST_SENT else places, sorted({row[5] for row in rows})


def word_grams(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(doc_id, at, gram, size): the hash of every `size` neighbouring words of every text, for each of the sizes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, words, bounds in word_hashes(batch.column(1)):
                counts = np.diff(bounds)
                row, at = np.repeat(np.arange(len(counts)), counts), np.arange(len(words)) - np.repeat(bounds[:-1], counts)
                for size in sizes:
                    grams = rolling_hashes(words, size).view(np.int64)
                    inner = row[: len(grams)] == row[size - 1 :]
                    columns = [ids[first + row[: len(grams)][inner]], at[: len(grams)][inner].astype(np.int32), grams[inner], np.full(inner.sum(), size, np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "at", "gram", "size"])

    return docs.mapInArrow(run, "doc_id long, at int, gram long, size int")


def words_in_order(votes: list[tuple[int, int]]) -> tuple[int, int, int]:
    """The longest chain of votes (place in the text, place in the template) in which both places grow: its number, first and last place in the text."""
    ends, last, before = [], [], {}  # the least template place that ends a chain of each length, and its vote
    for at, place in sorted(votes, key=lambda v: (v[0], -v[1])):
        length = bisect_left(ends, place)
        before[at, place] = last[length - 1] if length else None
        ends[length : length + 1], last[length : length + 1] = [place], [(at, place)]
    vote = last[-1]
    while before[vote]:
        vote = before[vote]
    return len(ends), vote[0], last[-1][0]


def _chains(votes: pa.Array) -> pa.Array:
    found = [dict(zip(("grams", "first", "last"), words_in_order([(v["at"], v["place"]) for v in group]))) for group in votes.to_pylist()]
    return pa.array(found, pa.struct({"grams": pa.int32(), "first": pa.int32(), "last": pa.int32()}))


def best_apart(spans: list[dict]) -> list[dict]:
    """Of spans that overlap the one with the greatest share, then the longest, then the first."""
    kept, taken = [], []  # taken: (first_word, last_word), in order
    for span in sorted(spans, key=lambda s: (-s["share"], s["first_word"] - s["last_word"], s["first_word"], s["label"])):
        place = bisect_left(taken, (span["last_word"] + 1,))
        if not place or taken[place - 1][1] < span["first_word"]:
            insort(taken, (span["first_word"], span["last_word"]))
            kept.append(span)
    return kept


_SPANS = "array<struct<label:string,exact:boolean,first_word:int,last_word:int,share:double>>"


def _apart(spans: pa.Array) -> pa.Array:
    texts = spans.to_pylist()
    return pa.array([[s for s in text if s["exact"]] + best_apart([s for s in text if not s["exact"]]) for text in texts], spans.type)


def license_spans(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(doc_id, label, exact, first_word, last_word, share): where texts have the templates.

    docs has doc_id (long) and text. Words are runs of ASCII letters and digits and of characters beyond ASCII, with
    A-Z read as a-z; places count words from 0, last_word is a span's last one. A phrase's spans are exact. A
    notice, which can be as long as a whole license, is found where at least 60 % of its word pairs stand in its order
    (of its grams of five words if it is long), in share, with few words put in or left out. Where notices overlap, the
    one with the greatest share is taken, so that a notice similar to another one isn't found twice. Null or empty texts
    have none. Rows without a doc_id are left out; rows that repeat one are taken to repeat its text.

    The votes for a template are divided by diagonal into overlapping bands, each twice as wide as a span may drift. So
    every span lies whole in a band, and a band's votes are bounded by the template, however long and repetitive a text is.
    """
    templates, sizes = template_places(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    diagonal, width = F.col("at") - F.col("place"), 2 * F.col("drift")
    bands = F.when(F.col("exact"), F.array(diagonal.cast("long"))).otherwise(
        F.array(2 * F.floor(diagonal / width), 2 * F.floor((diagonal + F.col("drift")) / width) + 1)
    )
    votes = (
        word_grams(rows, sizes)
        .join(templates, ["gram", "size"])
        .withColumn("band", F.explode(bands))
        .groupBy("doc_id", "template", "label", "exact", "grams", "size", "band")
        .agg(F.collect_set(F.struct("at", "place")).alias("votes"))
        .where(F.size("votes") >= F.col("grams") * F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE))
    )

    chain = F.arrow_udf(_chains, "struct<grams:int,first:int,last:int>")
    span = F.struct(
        "label",
        "exact",
        F.col("chain.first").alias("first_word"),
        (F.col("chain.last") + F.col("size") - 1).alias("last_word"),
        (F.col("chain.grams") / F.col("grams")).alias("share"),
    )
    chained = votes.withColumn("chain", chain("votes")).where(F.col("chain.grams") >= LEAST_SHARE * F.col("grams"))
    apart = F.arrow_udf(_apart, _SPANS)
    return chained.groupBy("doc_id").agg(F.collect_set(span).alias("spans")).select("doc_id", F.inline(apart("spans")))


def count_words(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words) for every row, in the words that license_spans counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = utf8_parts(batch.column(1))
            for first, last in row_blocks(offsets):
                inside = np.append(PLAIN_WORDS[data[int(offsets[first]) : int(offsets[last])]], False)
                starts = inside[:-1].copy()
                starts[1:] &= ~inside[:-2]
                edges = offsets[first : last + 1] - offsets[first]
                heads = edges[:-1][edges[:-1] < len(starts)]
                starts[heads] = inside[heads]
                total = np.concatenate([[0], np.cumsum(starts)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(np.diff(total[edges]))], names=["doc_id", "n_words"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_words long")
