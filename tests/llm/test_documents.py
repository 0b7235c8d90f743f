"""Tokenising, packing, sharding, languages, fingerprints, quality rules and page text."""

from __future__ import annotations

import itertools
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, languages, order_minhash, packing, quality, queries, sharding
from ledgerlens.llm.pages import render
from tests.compare import plan_text
from tests.llm.helpers import BYTE_TOKENIZER, WORD_TOKENIZER, odd_docs, plain_docs, small_tables


def test_byte_level_ids_and_round_trip(spark):
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    encoded = odd_docs(spark).withColumn("ids", bpe.encoder(BYTE_TOKENIZER)("text"))
    for row in encoded.withColumn("back", bpe.decoder(BYTE_TOKENIZER)("ids")).collect():
        assert row.ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_thousands_of_special_tokens_in_one_text():
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER)
    coder = bpe.ByteLevelBpe.of(Path(BYTE_TOKENIZER).read_text())
    text = "One made-up document. <|endoftext|><|endoftext|> another\n" * 4000
    ids = np.frombuffer(next(coder.encode([text])), "<i4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert coder.decode(ids) == text


def test_packing_places_every_token_once(spark):
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    docs = plain_docs(spark)
    pieces, windows = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs.coalesce(1), WORD_TOKENIZER, 1).collect():
        pieces[row.doc_id].append(row)
        windows[row.sequence_id].append(row)
    for row in docs.collect():
        own = sorted(pieces[row.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
    gaps = []
    for window in windows.values():
        window.sort(key=lambda p: p.offset)
        assert [p.offset for p in window] == np.cumsum([0, *(p.length for p in window[:-1])]).tolist()
        gaps.append(window[0].context - sum(p.length for p in window))
    assert min(gaps) >= 0 and sum(gap > 0 for gap in gaps) <= 1
    assert packing.pack(docs.limit(0), WORD_TOKENIZER, 1).isEmpty()


def test_steps_hold_nearly_equal_tokens_in_all_tasks(spark):
    docs = plain_docs(spark).select("doc_id", "text")
    docs = docs.crossJoin(spark.range(8)).select("doc_id", "text").repartition(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = packing.pack(docs, WORD_TOKENIZER, 1, contexts=(32, 64, 128), step_tokens=2048).select("doc_id", "start", "length", "step_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    loads = Counter()
    for row in rows:
        loads[row.step_id] += row.length
    assert len({step >> 33 for step in loads}) == 2 and len(loads) > 4 * packing.STEPS_AT_ONCE
    assert 0.8 * 2048 < min(loads.values()) <= max(loads.values()) < 1.2 * 2048
    assert sum(loads.values()) == sum(len(ids) + 1 for ids in token_ids(docs))


def token_ids(docs) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    return [tokenizer.encode(row.text or "", add_special_tokens=False).ids for row in docs.collect()]


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    docs = odd_docs(spark)
    rows, shards = sharding.assign(docs, 5).collect(), defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    texts = [(r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in docs.collect()]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter(texts)
    sizes = [sum(r.size for r in shard) for shard in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(size for _, size, _ in texts)
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards.values())
    assert sharding.assign(docs.limit(0), 5).isEmpty()


def test_held_out_languages_are_found(spark):
    found = queries.detect_languages(spark, small_tables()).where("held_out")
    truth = spark.read.parquet(f"{small_tables()}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows) > 0


def test_mixtures_and_texts_without_letters(spark):
    # Made-up languages for the test.
    rows = [("tala mura sila nata " * 40, "aa"), ("zock wrek vrux zwok " * 40, "bb"), ("unlabelled", None), (None, "cc")]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"))
    mixture = model.mixture("mura tala nata sila " * 30 + "wrek zock zwok vrux " * 10)
    assert list(mixture) == ["aa", "bb"] and 0.6 < mixture["aa"] < 0.9
    texts = spark.createDataFrame([(None,), ("",), ("12 %",), ("a",)], "text string")
    assert [r[0].lang for r in texts.select(languages.detector(model)("text")).collect()][:3] == ["und"] * 3


def made_up_languages(n: int) -> tuple[list[list[str]], languages.LanguageModel]:
    """Words of invented languages, and a model of them."""
    rng = np.random.default_rng(3)
    words = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6, p=letters)) for _ in range(200)] for letters in rng.dirichlet(np.ones(26), n)]
    counts = np.array([np.bincount(languages.trigrams(" ".join(w * 20)), minlength=languages.PLACES) + 0.5 for w in words])
    return words, languages.LanguageModel([f"l{i:03}" for i in range(n)], (counts / counts.sum(1, keepdims=True)).astype(np.float32))


def best_set(model: languages.LanguageModel, text: str) -> set[str]:
    """The languages with the highest penalised likelihood of all sets there are."""
    counts = np.bincount(languages.trigrams(text), minlength=languages.PLACES)
    likely, counts = model.likely[:, counts > 0].astype(float), counts[counts > 0]

    def worth(chosen: tuple[int, ...]) -> float:
        shares = np.ones(len(chosen)) / len(chosen)
        for _ in range(200):
            each = shares[:, None] * likely[list(chosen)]
            shares = (each / each.sum(0) * counts).sum(1) / counts.sum()
        return (np.log(shares @ likely[list(chosen)]) * counts).sum() - languages.PENALTY * np.log(counts.sum() + 1) * (len(chosen) - 1)

    sets = [s for k in range(1, len(likely) + 1) for s in itertools.combinations(range(len(likely)), k)]
    return {model.languages[i] for i in max(sets, key=worth)}


def test_languages_are_the_best_of_all_sets():
    words, model = made_up_languages(5)
    rng = np.random.default_rng(4)
    sizes = set()
    for _ in range(40):
        parts = rng.choice(5, rng.integers(1, 4), replace=False)
        text = " ".join(" ".join(rng.choice(words[i], rng.integers(30, 90))) for i in parts)
        found = model.mixture(text)
        assert set(found) == best_set(model, text) and abs(sum(found.values()) - 1) < 1e-6
        sizes.add(len(found))
    assert sizes == {1, 2, 3}


def test_many_languages_take_few_estimates(monkeypatch):
    words, model = made_up_languages(150)
    sizes, estimate = [], languages._estimate
    monkeypatch.setattr(languages, "_estimate", lambda likely, counts: (sizes.append(len(likely)), estimate(likely, counts))[1])
    assert list(model.mixture(" ".join(words[7][:120] + words[90][:80]))) == ["l007", "l090"]
    assert len(sizes) < 10


def test_next_document_and_likeness(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "RANGE_BYTES", 2000)
    docs = plain_docs(spark).withColumn("next_text", F.lit("taken"))
    rows = sorted(order_minhash.with_next(docs, ["text"]).collect(), key=lambda r: r.doc_id)
    assert [r.next_text_ for r in rows] == [r.text for r in (*rows[1:], rows[0])]
    a, b = (" ".join(f"{x}{i}" for i in range(200)) for x in "ab")
    half = a[: len(a) // 2]
    like = [(order_minhash.sketch(a) == order_minhash.sketch(other)).mean() for other in (a, a.replace("a7 ", ""), half + b, b)]
    assert like[0] == 1 and like[1] > 0.8 and like[1] > like[2] > like[3] == 0
    swapped = " ".join(reversed([a[i : i + 60] for i in range(0, len(a), 60)]))
    assert (order_minhash.sketch(a) == order_minhash.sketch(swapped)).mean() < 0.8


def test_likeness_of_texts_without_spaces():
    # Made-up strings of Chinese characters, and one long word.
    a, b = ("".join(chr(0x4E00 + int(i)) for i in np.random.default_rng(seed).integers(0, 3000, 400)) for seed in (1, 2))
    for text, other in ((a, b), ("".join(f"{i:03}x" for i in range(100)), "yz" * 200)):
        edits = (text, text[:200] + "-" + text[201:], text[:200] + other[:200], other)
        like = [(order_minhash.sketch(text) == order_minhash.sketch(edited)).mean() for edited in edits]
        assert like[0] == 1 > like[1] > 0.8 > like[2] > 0.05 > like[3]


def measured(text):
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + j for i, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
    spoken = [line for line in (text or "").split("\n") if line.encode().split()]
    return len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text or "")), len(spoken) - len(set(spoken)), len(covered)


def test_quality_ledger(spark):
    docs = odd_docs(spark)
    ledger, name = quality.add_ledger(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = ledger.select("text", F.col(name).alias("found")).collect()
    assert all(tuple(r.found[n] for n in names) == measured(r.text) for r in rows)
    bits = [r.found.failed for r in rows]
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(b & quality.PROSE.mask == 0 for b in bits)
    assert "EvalPython" not in plan_text(ledger) and "InPandas" not in plan_text(ledger)
    for row in quality.ablations(ledger.select(f"{name}.failed"), [quality.BASE, quality.PROSE]).collect():
        policy, bit = {"base": quality.BASE, "prose": quality.PROSE}[row.policy], 1 << list(quality.RULES).index(row.rule)
        assert row.n_failed == sum(b & bit > 0 for b in bits) and row.n_only_this == sum(b & policy.mask == bit for b in bits)


def test_page_layout():
    page = """<title>no</title><p>One<p>two <b>bold</b><ul><li>a<li>b</ul><div hidden>no</div>
      <table><tr><th>Name<th>Qty<tr><td>long name<td>1<tr><td>x<td>22</table><pre> a\n  b</pre>
      A<br>B<script>var t = "</p>"</script><i style="display: none">no</i> &lt;end&gt; 5 < 6"""
    assert render(page) == "One\n\ntwo bold\n\n- a\n- b\n\nName       Qty\nlong name  1\nx          22\n\n a\n  b\n\nA\nB <end> 5 < 6"
    assert render(None) is None and render("") == "" and render("<div>" * 5000 + "deep") == "deep"


def test_head_without_end_tag_and_text_between_cells():
    assert render("<head><title>no</title><p>Text") == "Text"
    assert render("<html><head>\n<meta name=a><style>no</style>\nText <b>too</b>") == "Text too"
    assert render("<head><noscript><p>no</noscript><title>no</title></head>Text") == "Text"
    assert render("<table><tr>all <b>of</b> it<td>a<td>b<tr><form><td>c<td>d</form></table>") == "all of it\na  b\nc  d"


def test_preformatted_text_with_elements_in_it():
    assert render("<pre><code>a\n b</code></pre>") == "a\n b"
    assert render("A<pre>\nx  = <b>1</b>\n\n<i>  y\n</i>z </pre>B") == "A\n\nx  = 1\n\n  y\nz \n\nB"
    assert render("<pre>a  b<br>c<ul><li>d\n  e</ul><table>\n<tr>\n<td>f  g</table></pre>") == "a  b\nc\n\n- d\n    e\n\nf  g"


def test_deeply_nested_elements():
    deep = "<font>" * 3000
    assert render(f"{deep}<script>no</script><i hidden>no<b>no</b></i>Text") == "Text"
    assert render(f"<div hidden>{deep}<div>no</div>no</div>Text") == "Text"
    for nested in ("<ul><li>", "<blockquote>", "<table><tr><td>", "<pre>", "<ol><li><table><tr><td>a<td>"):
        assert render(nested * 3000 + "Text <u hidden>no</u>end").endswith("Text end")
