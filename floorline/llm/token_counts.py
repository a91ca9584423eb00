"""Token counts from per-pre-token piece counts."""

from __future__ import annotations

import os
import re
from collections import Counter

from pyspark.sql import DataFrame

from floorline.llm.batches import map_columns, read_table

PRE_TOKEN = re.compile(" +[^ ]*")


def piece_counter(encode, cache_size: int = 400_000):
    """A function from texts to token counts for a piece model that merges nothing across a space.

    Such a model reads a space as the mark that opens a piece and puts one mark
    before the text, so runs of spaces with the word after them are coded
    independently. Each distinct pre-token of a batch is coded once; the counts
    are then joined to the documents' pre-token frequencies. The cache only
    saves repeated coding: it is emptied when full.
    """
    lone_mark = {" ": 1}  # a last space has no word to be coded with
    known = dict(lone_mark)

    def count(texts: list[str]) -> list[int]:
        frequencies = [Counter(PRE_TOKEN.findall(" " + t.replace("▁", " "))) if t else {} for t in texts]
        new = list(set().union(*frequencies) - known.keys())
        if len(known) + len(new) > cache_size:
            known.clear()
            known.update(lone_mark)
            new = list(set().union(*frequencies) - known.keys())
        for start in range(0, len(new), 10_000):
            part = new[start:start + 10_000]
            known.update(zip(part, map(len, encode([p[1:] for p in part]))))
        return [sum(known[p] * n for p, n in f.items()) for f in frequencies]

    return count


def count_tokens(df: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes, tokens and whether they exceed ``limit``, per row of ``doc_id, text``; null texts count as empty."""

    def make():
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = piece_counter(lambda parts: model.encode(parts, num_threads=1))

        def convert(columns: dict) -> dict:
            texts = [t or "" for t in columns["text"]]
            tokens = [n for i in range(0, len(texts), 500) for n in count(texts[i:i + 500])]
            return {"doc_id": columns["doc_id"], "n_bytes": [len(t.encode()) for t in texts],
                    "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}

        return convert

    return map_columns(df.select("doc_id", "text"), make,
                       "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the 32k piece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model")
