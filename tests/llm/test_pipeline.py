"""All stages of the corpus pipeline over awkward documents."""

import random

import corpus_pipeline
from episodic.llm.common import stored

SCHEMA = "doc_id long, rules string, text string, lang string, stats int, source string, n_chars long, mix string, lines_cut int, task long"


def test_stages_keep_clean_documents_and_other_columns(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghiklmnorstu") for _ in range(rng.randrange(2, 9))) for _ in range(900)]
    texts = [". ".join(" ".join(rng.choice(words) for _ in range(12)) for _ in range(12)) for _ in range(60)]
    rows = [(i, "r", t, "en", i, rng.choice(["a", "b", None]), len(t or ""), "m", 7, None) for i, t in enumerate([*texts, texts[0], None, "", "x"])]
    rows += [rows[5]] * 2 + [(None, None, texts[9], None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for some in (docs, docs.limit(0)):
        seen = {}
        for name, stage in corpus_pipeline.STAGES:
            columns, some = some.columns, stored(stage(spark, some, ""))
            seen[name] = some.collect()
            assert name == "packing" or some.columns == columns
        kept = seen["near-duplicates"]
        assert all((r.rules, r.stats, r.mix, r.lines_cut) == ("r", r.doc_id, "m", 7) for r in kept if r.doc_id is not None)
        if seen["quality rules"]:
            assert {r.doc_id for r in kept} >= set(range(60)) - {5, 9} and 60 not in {r.doc_id for r in kept}
        assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["source mixing"]}
