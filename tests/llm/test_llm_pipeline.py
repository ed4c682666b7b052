"""The whole pipeline on made-up documents, odd rows included."""

import os
import random

import sentencepiece

import corpus_pipeline
from staylens.llm.packing import TOKEN_BUDGET
from staylens.llm.sentencepieces import MODEL_FILE


def prose(seed, sentences=12):
    rng = random.Random(seed)
    return " ".join("The " + " ".join("".join(rng.choices("abcdeilnorst", k=5)) for _ in range(9)) + "." for _ in range(sentences))


def test_every_stage_takes_effect(spark, tmp_path):
    # Made-up texts and credentials; none was ever valid.
    menu, notice = "Home | About | Login", "This line stands at the end of each of these documents."
    rows = [(1, prose(1) + f"\n{menu}", "a"), (2, prose(2) + "\ntoken=abcdefghijkl is here.", "a"), (3, "too short", "a"),
            (4, prose(4), "a"), (5, prose(4), "b"), (6, None, "a"), (7, "", None), (None, prose(8), "a"), (None, prose(9), "a"),
            (10, prose(10), "a"), (10, prose(11), "a"), (12, prose(12), "a"), (12, prose(12), "a")]
    rows += [(20 + i, f"{prose(20 + i)}\n{notice}", "c") for i in range(6)]
    docs = spark.createDataFrame([(*r, "en", 0) for r in rows], "doc_id long, text string, source string, lang string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    texts = sorted((r.doc_id or 0, model.decode(list(r.ids))) for r in packed)
    want = [(0, prose(8)), (0, prose(9)), (1, prose(1)), (2, prose(2) + "\n[secret] is here."), (4, prose(4)), (10, prose(10)),
            (10, prose(11)), *[(20 + i, prose(20 + i)) for i in range(5)], (25, f"{prose(25)}\n{notice}")]
    assert [t for t in texts if t[0] != 12] == sorted(want)
    assert {t for t in texts if t[0] == 12} == {(12, prose(12))}
    assert all(r.n_tokens == len(r.ids) <= r.bucket <= TOKEN_BUDGET for r in packed)
    assert len({(r.bucket, r.batch, r.slot) for r in packed}) == len(packed)
