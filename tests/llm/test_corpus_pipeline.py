"""The corpus pipeline on a small corpus with odd rows; all texts and credentials are made up."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    draw = random.Random(seed)
    return " ".join(draw.choice("kaba lode mino reto suba tola kade lomi".split()) + str(draw.randrange(300))
                    for _ in range(words)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    item, secret = prose("item", 40), "password = abcdefabcdef123456"
    texts = {i: prose(i) + (" You grumblig fool. " if i % 5 == 0 else " ") + prose(-i, 20) for i in range(1, 300)}
    texts |= {301: texts[1], 302: prose(302) + " " + item + " " + prose(303), 303: prose(304) + f" {secret} end", 304: None,
              305: "", 306: " \n"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    rows += [(303, texts[303], "en", "s0", 1), (None, prose(400), None, None, None)]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(1, 300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_clean_documents_and_drop_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(df):
        return {r.doc_id for r in df.collect()}

    calm = stages["toxicity"](spark, docs, corpus)
    assert calm.columns == docs.columns
    assert ids(calm) == {i for i in ids(docs) if i is None or i > 300 or i % 5}
    single = stages["simhash_near_dedup"](spark, calm, corpus)
    # The copy goes, and of the texts without words the one with the smallest id stays.
    assert ids(calm) - ids(single) == {301, 305, 306} and single.where("doc_id = 303").count() == 1
    unseen = stages["benchmark_decontamination"](spark, single, corpus)
    assert ids(single) - ids(unseen) == {302}
    masked = stages["secret_scans"](spark, unseen, corpus)
    assert ids(masked) == ids(unseen) and masked.columns == docs.columns
    assert "[secret] end" in masked.where("doc_id = 303").first().text


def test_whole_run_gives_token_ids_and_stands_an_empty_corpus(spark, corpus, tmp_path):
    out = corpus_pipeline.run(spark, corpus)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and out.where("n_tokens * 4 <> length(ids)").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
