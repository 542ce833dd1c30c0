"""Language model: held-out accuracy on invented languages, texts without letters."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from snaptrail.llm.common import held_out
from snaptrail.llm.language import fit_languages, language_of
from tests.llm.rows import ODD_TEXTS, documents

#: Invented words; the two languages of each family share many of them.
VOCABULARY = {"de": ["der", "und", "schein", "haus", "stark"], "nl": ["der", "und", "schijn", "huis", "sterk"],
              "es": ["que", "por", "casa", "fuerte", "ñandu"], "fr": ["que", "par", "maison", "forte", "être"]}


def test_held_out_accuracy(spark):
    rng = random.Random(7)
    langs = [rng.choice(list(VOCABULARY)) for _ in range(1_200)]
    texts = [" ".join(rng.choices(VOCABULARY[lang], k=rng.randint(6, 40))) for lang in langs]
    docs = documents(spark, texts + ODD_TEXTS, langs=langs + [None] * len(ODD_TEXTS))
    unseen = held_out(F.col("doc_id"))
    predict = language_of(spark, fit_languages(docs.where(~unseen)))
    rows = docs.select("doc_id", "lang", "text", unseen.alias("unseen"), predict("text").alias("told")).collect()
    tested = [r for r in rows if r["unseen"] and r["lang"]]
    assert len(tested) > 200 and sum(r["lang"] == r["told"]["lang"] for r in tested) > 0.97 * len(tested)
    for r in rows:
        assert 0 <= r["told"]["score"] <= 1
        assert (r["told"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or ""))


def test_without_labels_nothing_is_told(spark):
    docs = documents(spark, ["some text"], langs=[None])
    assert docs.select(language_of(spark, fit_languages(docs))("text")["lang"]).first()[0] == "und"
