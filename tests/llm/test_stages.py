"""Every stage of the corpus pipeline on odd documents made up for the tests, and with columns of any name."""

import random

import pytest

import corpus_pipeline
from tabulon.llm import stages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that results and helpers of the stages have too.
CLASHING = ["score", "rules", "copies", "lang_pred", "repeats", "of", "copy", "doc", "size", "hash", "place", "column_0", "component_id", "a.b"]


def made_up_documents():
    rng = random.Random(9)
    words = {"aa": ["kata", "mika", "taka", "kami", "naka"], "bb": ["strong", "thorn", "north", "worth", "forth"]}
    rows = []
    for i in range(80):
        lang = ["aa", "bb"][i % 2]
        text = " ".join(rng.choice(words[lang]) + rng.choice(words[lang]) for _ in range(rng.randrange(8, 60)))
        rows.append((i, text, lang if i % 5 else None, [None, "s", "t"][i % 3]))
    rows += [(100 + i, rows[0][1], None, "s") for i in range(20)]
    rows += [(200, None, None, "s"), (201, "", "aa", "s"), (202, "12 34 !", None, "t"), (203, rows[1][1] + " end", "bb", "t")]
    return [(*row, len(row[1] or "")) for row in rows]


def rows_of(df):
    return sorted((tuple(r)[:5] for r in df.collect()), key=repr)


@pytest.mark.parametrize("stage", [stages.identify_language, stages.drop_near_duplicates, stages.mix_sources])
def test_stages_keep_columns_of_any_name(spark, stage):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    more = spark.createDataFrame([(*row, *range(len(CLASHING))) for row in made_up_documents()],
                                 SCHEMA + "".join(f", `{name}` int" for name in CLASHING))
    plain, found = stage(spark, docs, ""), stage(spark, more, "")
    assert plain.columns == docs.columns and found.columns == more.columns
    assert rows_of(found) == rows_of(plain) and plain.count() > 0
    assert all(tuple(r)[5:] == tuple(range(len(CLASHING))) for r in found.collect())
    assert stage(spark, more.limit(0), "").count() == 0


def test_the_stages_take_effect(spark, tmp_path):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    told = stages.identify_language(spark, docs, "")
    assert {r[0] for r in rows_of(told)} == {r[0] for r in rows} - {200, 201, 202}
    assert all(r["lang"] == ["aa", "bb"][r["doc_id"] % 2] for r in told.collect() if r["doc_id"] < 80)
    once = stages.drop_near_duplicates(spark, told, "")
    assert {r[0] for r in rows_of(once)} == set(range(80))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= set(range(80)) and all(r["length"] <= 4096 for r in packed)
