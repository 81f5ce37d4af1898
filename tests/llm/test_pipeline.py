"""All stages one after another, on texts of which each stage has some to act on."""

import random

import corpus_pipeline


def test_stages(spark, table, odd_texts):
    rng = random.Random(12)
    draw = lambda n: " ".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") + rng.choice("lnrs") + rng.choice("aeiou") for _ in range(n))
    # The insult and the credential are invented for this test.
    plain = [draw(60) for _ in range(200)]
    toxic = [draw(30) + " grumpel " + draw(30) for _ in range(60)]
    item = draw(20)
    extra = [plain[0], plain[1] + " more", draw(60) + " " + item, draw(40) + " password: hunter22 " + draw(5)]
    texts = odd_texts + plain + toxic + extra
    first = len(odd_texts)
    labels = [(first + i, 1, int(i >= 200)) for i in range(250)]
    root = table(texts, labels=(labels, "doc_id long, quality int, toxic int"), benchmark=([(1, item)], "item_id long, text string"))
    documents = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "1 as score", "2 as findings", "3 as taken")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = documents.columns
        documents = stage(spark, documents, root)
        path = f"{root}/{name}"
        documents.write.parquet(path)
        documents = spark.read.parquet(path)
        assert documents.columns == columns
        left[name] = {r.doc_id: r for r in documents.collect()}
    end = first + 260
    assert set(left["toxicity"]) == set(range(first + 200)) | set(range(end, end + 4))
    assert set(left["near duplicates"]) == set(left["toxicity"]) - {end, end + 1}
    assert set(left["decontamination"]) == set(left["near duplicates"]) - {end + 2}
    secret = left["secrets"][end + 3]
    assert "[assign]" in secret.text and "hunter22" not in secret.text and secret.n_chars == len(secret.text)
    assert all(left["secrets"][i].text == texts[i] for i in range(first, first + 200))
    mix = corpus_pipeline.mix_sources(spark, documents, root).collect()
    assert {r.doc_id for r in mix} <= set(left["secrets"]) and all(0 < r.copies <= 2 for r in mix)


def test_run_on_the_stored_table(spark, small_root):
    columns = corpus_pipeline.run(spark, small_root).columns
    assert columns[-2:] == ["taken", "copies"]


def test_rows_without_an_id_and_repeated_rows(spark, table):
    rng = random.Random(5)
    draw = lambda n: " ".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") + rng.choice("lnrs") + rng.choice("aeiou") for _ in range(n))
    # The credential is invented for this test.
    root = table([draw(40) for _ in range(30)], labels=([], "doc_id long, quality int, toxic int"), benchmark=([], "item_id long, text string"))
    documents = spark.read.parquet(f"{root}/documents.parquet")
    extra = [(None, draw(30) + " password: hunter22", "en", None, 9), (None, None, None, None, None), (None, draw(50), "en", "s1", 9)]
    documents = documents.union(spark.createDataFrame(extra, documents.schema)).union(documents.where("doc_id = 3"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents, root).write.parquet(f"{root}/{name}")
        documents = spark.read.parquet(f"{root}/{name}")
        assert documents.count() == 34
    assert documents.where("doc_id is null and text like '%[assign]%'").count() == 1
    mixed = corpus_pipeline.mix_sources(spark, documents, root)
    assert mixed.where("doc_id = 3").count() <= 2 and mixed.count() <= 33
