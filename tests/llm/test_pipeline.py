"""The corpus pipeline as a whole, and the mix of rows with null and repeated ids, on small made-up rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from keelson.llm import source_mix

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_mix_repeats_rows_without_their_own_id(spark):
    texts = [(None, "a b c d"), (None, "e f g"), (1, "h i"), (1, "j k l m"), (2, "l m n"), (2, "l m n"), (2, "l m n"), (None, None), (3, "")]
    docs = spark.createDataFrame([(i, t, f"s{k % 2}", k) for k, (i, t) in enumerate(texts)], "doc_id bigint, text string, source string, extra int")
    mix = source_mix.mix_sources(docs, weights=(5.0, 1.0))
    asked = Counter()
    for r in mix.collect():
        asked[r.doc_id, r["size"]] += r.repeats
    mixed = source_mix.repeat_documents(docs, mix)
    found = Counter((r.doc_id, len((r.text or "").split())) for r in mixed.collect())
    assert mixed.columns == docs.columns and found == +asked


def made_up_documents(n):
    """Invented texts in three sources with exact and near copies, and some invented insults that stand for toxic words."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    rows, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=60), i % 7 == 3
        if toxic:
            text[5], text[30] = "grumblefritz", "snotterblag"
        if i % 10 == 9:
            text = rows[i - 1][1].split(" ")
            if i % 20 == 9:
                text[3] = "changed"
        rows.append((i, " ".join(text), "en", f"s{i % 3}", 1))
        labels.append((i, 1, int("grumblefritz" in text)))
    return rows, labels


@pytest.mark.parametrize("kind", ["normal", "odd", "empty"])
def test_pipeline_on_whole_tables(spark, scratch, kind):
    rows, labels = made_up_documents(300)
    if kind == "odd":
        rows += [(None, "a text without an id", "en", None, None), (None, "another text of that kind", None, None, 1), (7, None, None, None, None), (8, "", "de", "s0", 0), *rows[:3]]
    docs = spark.createDataFrame(rows if kind != "empty" else [], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    if kind == "empty":
        assert found == []
        return
    toxic = {i for i, _, bad in labels if bad}
    ids = Counter(r.doc_id for r in found)
    assert not toxic & set(ids) and all(len(r.ids) > 0 for r in found if r.doc_id not in (7, 8))
    copies = [(i - 1, i) for i in range(9, 300, 10) if i - 1 not in toxic]
    assert not any(a in ids and b in ids for a, b in copies)
    # Each source gives at most three rounds of its documents.
    assert max(n for i, n in ids.items() if i is not None) <= 3 and len(ids) > 100
