import random

import numpy as np
from corpus import documents, odd_texts

from verdant.llm.language import fit_text_model, identify_languages, page_evidence, visible_text
from verdant.llm.mixture import TermOfWord, count_terms, fit_topics, mix, quotas, rake, term
from verdant.llm.queries import MIXTURE_POWER


def kept_tokens(rows, margin):
    rows = rows.assign(sampled=rows["n_tokens"] * rows["keep_probability"])
    return rows.groupby(margin, dropna=False)[["n_tokens", "sampled"]].sum()


def test_a_worker_remembers_few_words():
    terms = TermOfWord()
    words = [b"word%d" % k for k in range(120_000)]
    assert [terms[w] for w in words] == [term(w) for w in words]
    assert len(terms) <= 50_000


def test_quotas_keep_scarce_values_whole():
    assert np.allclose(quotas(np.array([900.0, 100.0]), 0.5, 400), [300, 100])
    assert np.allclose(quotas(np.array([900.0, 400.0, 1.0]), 0.5, 501), [300, 200, 1])
    assert np.allclose(quotas(np.array([5.0, 0.0]), 0.5, 5), [5, 0])


def test_raking_meets_every_margin(spark):
    draw = random.Random(8)
    cells = [(f"s{k}" if k else None, lang, topic, int(draw.paretovariate(1.5) * 20)) for k in range(60) for lang in ("en", "de", None) for topic in range(3)]
    power = {"source": 0.8, "lang": 0.7, "topic": 0.9}
    raked = rake(spark.createDataFrame(cells, "source string, lang string, topic int, n long"), power, 0.6).collect()
    keep = {(r.source, r.lang, r.topic): r.keep for r in raked}
    assert len(keep) == len(cells) and all(0 < k <= 1 for k in keep.values())
    total = sum(c[3] for c in cells)
    for place, margin in enumerate(("source", "lang", "topic")):
        values = sorted({c[place] for c in cells}, key=str)
        tokens, kept = (np.array([sum(f(c) for c in cells if c[place] == v) for v in values], float) for f in (lambda c: c[3], lambda c: c[3] * keep[c[:3]]))
        assert np.abs(kept - quotas(tokens, power[margin], 0.6 * total)).max() < 0.01 * total, margin


def test_sampled_tokens_follow_the_targets(spark):
    rows = spark.range(0, 6000).selectExpr(
        "id as doc_id", "repeat('some words ', 5) as text", "if(id % 3 > 0, 'big', 'small') as source", "'en' as lang"
    )
    got = mix(rows, fit_topics(rows), {"source": 0.5}, budget_share=0.6).where("kept").groupBy("source").sum("n_tokens").collect()
    tokens = {r[0]: r[1] for r in got}
    assert abs(tokens["big"] / sum(tokens.values()) - 2**0.5 / (1 + 2**0.5)) < 0.03
    assert abs(sum(tokens.values()) / 60_000 - 0.6) < 0.03


def test_production_settings_keep_most_and_even_out(spark, data_dir):
    docs = count_terms(spark.read.parquet(str(data_dir / "sf0.1/documents.parquet")))
    rows = mix(docs, fit_topics(docs), MIXTURE_POWER).toPandas()
    assert abs((rows["n_tokens"] * rows["keep_probability"]).sum() / rows["n_tokens"].sum() - 0.9) < 0.01
    for margin, power in MIXTURE_POWER.items():
        sums = kept_tokens(rows, margin)
        want = quotas(sums["n_tokens"].to_numpy(float), power, 0.9 * sums["n_tokens"].sum())
        assert np.abs(sums["sampled"] - want).max() < 0.02 * sums["n_tokens"].sum(), margin


def test_a_tiny_source_changes_nothing_for_the_others(spark):
    rows = spark.range(0, 3000).selectExpr("id as doc_id", "repeat('some words ', 5) as text", "concat('s', id % 3) as source", "'en' as lang")
    tiny = spark.createDataFrame([(3000, "word", "tiny", "en")], rows.schema)
    shares = []
    for docs in (rows, rows.union(tiny)):
        sums = kept_tokens(mix(docs, fit_topics(docs), MIXTURE_POWER).toPandas(), "source")
        shares.append((sums["sampled"] / sums["n_tokens"]).to_dict())
    assert all(abs(shares[0][s] - shares[1][s]) < 0.01 and shares[0][s] > 0.85 for s in ("s0", "s1", "s2"))
    assert shares[1]["tiny"] > 0.99


def test_each_small_source_has_its_own_target(spark):
    rows = spark.range(0, 6000).selectExpr(
        "id as doc_id", "'some words' as text", "if(id < 2000, 'big', concat('small', id % 2000)) as source", "'en' as lang"
    )
    got = mix(rows, fit_topics(rows), {"source": 0.5}, budget_share=0.7).groupBy("source").agg({"keep_probability": "max"}).collect()
    keep = {r[0]: r[1] for r in got}
    assert len(keep) == 2001
    assert keep["big"] < 0.2 < 0.9 < min(v for k, v in keep.items() if k != "big")


def test_a_rare_vocabulary_gets_its_own_topic(spark):
    group = "if(id % 2000 = 10, 'rare', concat('g', id % 7))"
    rows = spark.range(0, 6000).selectExpr(
        "id as doc_id", f"concat_ws(' ', transform(sequence(1, 9), k -> concat({group}, 'word', k))) as text", "'web' as source", "'en' as lang"
    )
    topics = mix(rows, fit_topics(rows), {}).selectExpr("doc_id % 2000 = 10 as rare", "topic").distinct().collect()
    assert len(topics) == len({r.topic for r in topics}) == 8
    assert sum(r.rare for r in topics) == 1


def test_mixture_takes_odd_rows(spark):
    docs = documents(spark, odd_texts())
    nameless = docs.selectExpr("doc_id", "text", "cast(null as string) lang", "cast(null as string) source")
    both = docs.select("doc_id", "text", "lang", "source").union(nameless)
    rows = mix(both, fit_topics(both), {}).collect()
    assert len(rows) == 2 * len(odd_texts()) and all(r.kept is not None for r in rows)
    assert mix(docs.limit(0), fit_topics(docs.limit(0)), {}).collect() == []


def pages(spark):
    """Web pages in two invented languages, made up for the test."""
    draw = random.Random(2)
    words = {"de": ["sche", "unge", "keit", "verzu"], "fr": ["eaux", "ouille", "tre", "quai"]}
    rows = []
    for k in range(120):
        lang = "de" if k % 3 else "fr"
        body = " ".join(draw.choices(words[lang], k=30))
        host = "one.example.de" if lang == "de" else "deux.example.fr"
        rows.append((k, f"https://{host}/p{k}", f'<html lang="{lang}"><script>var x="eaux<p>";</script><p>{body}</p>'))
    rows.append((200, "https://one.example.de/x", "<html><p>12 34</p>"))
    rows.append((201, "https://deux.example.fr/y", None))
    rows.append((202, None, '<html lang="fr"><p>' + "sche unge keit " * 9))
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_text_markup_and_host_decide_together(spark):
    found = {r.id: r for r in identify_languages(page_evidence(pages(spark)), ["de", "fr"]).collect()}
    assert len(found) == 123
    assert all(found[k].language == ("de" if k % 3 else "fr") for k in range(120))
    assert (found[200].language, found[200].text_language) == ("de", None)  # by its host
    assert (found[201].language, found[201].text_language) == ("fr", None)
    assert found[202].language == "de"  # the text outweighs what the markup says


def test_declared_language_after_a_long_comment(spark):
    page = f"<!-- {'server output ' * 1000} --><html lang='fr'><p>12"
    rows = spark.createDataFrame([(1, None, page)], "page_id long, url string, html string")
    assert page_evidence(rows).first().declared == "fr"


def test_languages_come_from_the_rows_and_others_are_told_apart(spark):
    """Texts in invented languages, made up for the test; nothing declares the last one."""
    draw = random.Random(4)
    words = {"it": ["zione", "gli", "perch", "aggio"], "pl": ["szcz", "owy", "nie", "rzek"], None: ["kkuu", "yht", "jossa", "vaan"]}
    rows = [(k, " ".join(draw.choices(words[lang], k=40)), lang, "web") for k, lang in enumerate([*["it"] * 60, *["pl"] * 9, *[None] * 9])]
    found = identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, host string")).collect()
    assert {(r.id, r.language) for r in found} == {(k, lang or "other") for k, _, lang, _ in rows}


def test_rarely_declared_codes_are_no_languages(spark):
    """Texts in two invented languages, made up for the test; some declare a mistyped code."""
    draw = random.Random(6)
    words = {"it": ["zione", "gli", "perch", "aggio"], "pl": ["szcz", "owy", "nie", "rzek"]}
    rows = []
    for k in range(200):
        lang = "it" if k % 2 else "pl"
        rows.append((k, " ".join(draw.choices(words[lang], k=40)), {7: "ti", 8: "lp"}.get(k, lang), "web"))
    rows += rows[:3]  # repeated rows
    table = spark.createDataFrame(rows, "id long, text string, declared string, host string")
    assert fit_text_model(table, least_share=0.01).languages == ["it", "pl", "other"]
    found = identify_languages(table, least_share=0.01).collect()
    assert len(found) == 203 and all(r.language == ("it" if r.id % 2 else "pl") for r in found)


def test_no_pages(spark):
    assert identify_languages(page_evidence(pages(spark).limit(0)), ["de", "fr"]).collect() == []


def test_visible_text():
    assert visible_text("<p>a &amp; b<!-- c --><style>d</style><br>e <script>f").split() == ["a", "&", "b", "e"]
