"""The text jobs against brute-force answers, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carryover.llm import (archives, compression_quality, copies, encoding, main_text, mixing, packing, rules,
                           sharding, shingles, similar_texts, token_counts)

WORDS = ("alder birch cedar dogwood elder fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince "
         "rowan spruce teak umbrella viburnum willow yew zelkova").split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Copies, near copies, repeated rows, NULLs, empty, short and long texts."""
    base, near = prose(1, 120), prose(1, 120).split()
    near[60] = "changed"
    rows = [(1, base, "a"), (2, base, "a"), (3, base.upper(), "b"), (4, " ".join(near), "b"), (5, prose(2, 80), None),
            (6, None, "a"), (7, "", "b"), (8, " \n\t ", "a"), (9, "one two", "c"), (10, "one two", "c"),
            (None, base, None), (None, None, None), (11, prose(3, 9000), "b"), (11, prose(3, 9000), "b"),
            (12, "é" * 40_000 + " <|endoftext|> 日本語", "c"), (13, "word " * 300, "a")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    # columns whose names a job might use for itself
    rows = [(*r, i, "x", 1) for i, r in enumerate(odd_rows())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, shard string, hash int")


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pieces_give_the_ids_of_whole_texts(tokenizer_path):
    encoder = encoding.TextEncoder(encoding.read_definition(tokenizer_path), max_pieces=500)
    rng = random.Random(4)
    parts = ["can't", "'tis", "Größe", "naïve", "x2", "3.14", "...", "?!", ",", ".", "-", "_a", "ªb", "дом", "abд", "ไทย",
             "日本", "e\u0301", "🙂", " ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x1c", "\x00", "<|endoftext|>"]
    texts = ["", *("".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000))]
    whole = [np.array(e.ids, "<u4").tobytes()
             for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == whole


def test_slots_are_shared_evenly_and_stay_put():
    names = [f"s{i}" for i in range(10)]
    full = sharding.fill_slots(names, 1009)
    assert max(Counter(full).values()) - min(Counter(full).values()) <= 1
    less = sharding.fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(full, less) if a != 9)
    assert moved < 0.1 * 1009
    with pytest.raises(ValueError):
        sharding.fill_slots(names, 1000)


def test_rows_keep_their_shard(docs):
    placed = sharding.place_rows(docs, "doc_id", ["a", "b", "c"], 101)
    rows = placed.collect()
    assert len(rows) == docs.count() and placed.columns.count("shard") == 1
    assert len({r.shard for r in rows if r.doc_id == 11}) == 1
    assert sharding.place_rows(docs.limit(0), "doc_id", ["a"], 101).count() == 0


def test_documents_without_id_are_spread_and_whole(spark, tmp_path):
    rows = [(None, f"text {i}") for i in range(50)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    placed = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted(r.text for r in placed) == sorted(text for _, text in rows)
    assert len({r.shard for r in placed}) > 25


def counted(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts(docs, spark):
    more = spark.createDataFrame([(20, "a b c a b c\nx\nx\n \n\n#$ a b c"), (21, "a a a a"), (22, "\n\n")],
                                 "doc_id long, text string")
    for df in (docs.select("doc_id", "text"), more):
        got = Counter(tuple(r)[:6] for r in rules.judge(df).collect())
        assert got == Counter((r.doc_id, *counted(r.text)) for r in df.collect())
    assert rules.judge(more.limit(0)).count() == 0


def test_quality_rules_keep_prose_and_drop_symbols(spark):
    def sentence(rng):
        return " ".join(rng.choice(["the", "of", "and", "to", "in", *WORDS]) for _ in range(12)).capitalize() + "."
    rng = random.Random(5)
    prose_rows = [(i, " ".join(sentence(rng) for _ in range(10))) for i in range(40)]
    noise = [(100 + i, t.replace(" ", "%%% ")) for i, t in prose_rows[:5]]
    kept = {r.doc_id: r.kept for r in rules.judge(
        spark.createDataFrame(prose_rows + noise, "doc_id long, text string")).collect()}
    assert all(kept[i] for i in range(40)) and not any(kept[100 + i] for i in range(5))


OTHER_PROSE = {
    "Italian": "Quando la mattina il sole sale sopra le colline, gli abitanti del paese aprono le finestre e preparano il "
               "caffè. Il fornaio porta il pane caldo nelle case, mentre i bambini corrono verso la scuola con gli zaini "
               "pieni di libri. Nel pomeriggio le strade sono tranquille, perché tutti lavorano nei campi.",
    "Russian": "Утром солнце поднимается над холмами, и жители деревни открывают окна и варят кофе. Пекарь разносит тёплый "
               "хлеб по домам, а дети бегут в школу с тяжёлыми рюкзаками. Днём на улицах тихо, потому что все работают в "
               "поле или отдыхают в тени деревьев. Вечером люди собираются на площади и говорят о погоде, и об урожае, и о "
               "новостях.",
    "plain English": "Yesterday my sister visited our garden with her children. She picked ripe apples while they played near "
                     "our old shed. My brother made lunch, then we all sat outside with cold lemonade. Her youngest son told "
                     "us about his school, his friends, his new football. We laughed until dark, then walked home along "
                     "quiet streets, tired but happy."}


def test_prose_without_listed_words_is_kept_and_word_lists_are_not(spark):
    rng = random.Random(5)
    usual = [(i, " ".join(" ".join(rng.choice(["the", "of", "and", "to", "in", *WORDS]) for _ in range(12)).capitalize() + "."
                          for _ in range(10))) for i in range(40)]
    lists = [(100 + n, ". ".join(" ".join(f"{a}{b}" for a, b in zip(rng.choices(WORDS, k=10), rng.choices(WORDS, k=10)))
                                 for _ in range(n))) for n in (20, 60)]
    other = [(200 + i, text) for i, text in enumerate(OTHER_PROSE.values())]
    kept = {r.doc_id: r.kept for r in rules.judge(
        spark.createDataFrame(usual + lists + other, "doc_id long, text string")).collect()}
    assert all(kept[i] for i, _ in usual + other) and not any(kept[i] for i, _ in lists)


def brute_classes(rows: list[tuple]) -> Counter:
    sets = []
    for _, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    links = Counter()
    for i in range(len(rows)):
        for j in range(len(rows)):
            if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = defaultdict(list)
    for i, r in enumerate(root):
        ids[r].append(rows[i][0])
    return Counter((row[0], min((x for x in ids[root[i]] if x is not None), default=None), links[i])
                   for i, row in enumerate(rows))


def test_similarity_classes(docs):
    got = Counter((r.doc_id, r.class_id, r.n_links) for r in similar_texts.similarity_classes(docs).collect())
    assert got == brute_classes(odd_rows())


def test_similarity_in_a_large_group(spark):
    rng = random.Random(3)
    base, rows = prose(9, 100).split(), []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(5)):
            words[rng.randrange(100)] = f"new{rng.randrange(10_000)}"
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(tuple(r)[:3] for r in similar_texts.similarity_classes(df).collect()) == brute_classes(rows)


def test_one_of_each_class_keeps_columns(docs):
    left = similar_texts.one_of_each_class(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(
        [None, None, 3, 5, 6, 7, 8, 9, 11, 12, 13])
    assert similar_texts.one_of_each_class(docs.limit(0)).count() == 0


def test_shingles_across_segments(monkeypatch):
    text = prose(4, 500)
    whole = shingles.shingles(text)
    monkeypatch.setattr(shingles, "_SEGMENT", 64)
    assert np.array_equal(whole, shingles.shingles("  " + text.replace(" ", " \n")))


def test_copies(docs):
    rows = copies.find_copies(docs).collect()
    text = {i: (r[1] or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
            for i, r in enumerate(odd_rows())}
    groups = defaultdict(list)
    for i, t in text.items():
        groups[hashlib.sha256(t.encode()).hexdigest()].append(odd_rows()[i][0])
    expected = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), digest)
                       for digest, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(groups.keys())
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_hash_collisions_do_not_merge_texts(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1, "ab"), (2, "cd"), (3, "AB"), (4, "xyz")], "doc_id long, text string")
    rows = copies.find_copies(df, content_hash=lambda c: F.length(c)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
        (1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 4, 1, True)}


def test_shares_are_capped_and_shared_out():
    assert mixing.share_out([100, 100], [3, 1], 10) == [150, 50]
    assert mixing.share_out([10, 100, 90], [8, 1, 1], 3) == [30, 85, 85]
    assert mixing.share_out([0, 10], [1, 1], 3) == [0, 10]


def test_mix_reaches_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 17), "abc"[i % 10 % 3] if i % 10 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (mixing.mix(df, mixing.five_two_one).toPandas() for _ in range(2))
    assert Counter(zip(first.doc_id, first.copies)) == Counter(zip(again.doc_id, again.copies))
    assert first.copies.max() <= 3 and len(first) == 600
    first["taken"] = first["size"] * first.copies
    for _, group in first.groupby(first.source.fillna("")):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 40
    drawn = mixing.draw(df, mixing.five_two_one)
    assert Counter(r.doc_id for r in drawn.collect()) == Counter(
        {i: c for i, c in zip(first.doc_id, first.copies) if c})


def test_mix_takes_what_drawing_one_by_one_takes(spark):
    """Every second document is made up to be a hundredth as good as the others."""
    df = spark.createDataFrame([(i, prose(i, 5 + i % 40), "abc"[i % 7 % 3]) for i in range(500)],
                               "doc_id long, text string, source string")

    def quality(rows, columns):
        return rows.select(*columns, F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.01).alias("score"))

    hashes = {r.doc_id: r.h for r in df.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text").alias("h")).collect()}
    rows = mixing.mix(df, mixing.five_two_one, quality=quality).collect()
    for source in "abc":
        group = [r for r in rows if r.source == source]
        whole, rest = divmod(group[0].target, group[0].source_size)
        expected = {}
        keys = {r.doc_id: -math.log((((hashes[r.doc_id] % 2 ** 64) >> 11) + 0.5) / 2 ** 53) / (0.01 if r.doc_id % 2 else 1)
                for r in group}
        used = 0
        for r in sorted(group, key=lambda r: keys[r.doc_id]):
            expected[r.doc_id] = whole + (used + r.size / 2 <= rest)
            used += r.size
        assert {r.doc_id: r.copies for r in group} == expected


def test_repetitions_of_a_document_lie_apart(spark):
    df = spark.createDataFrame([(i, prose(i, 20), "ab"[i > 9]) for i in range(200)], "doc_id long, text string, source string")
    ids = [r.doc_id for r in mixing.draw(df, mixing.five_two_one).collect()]
    assert max(Counter(ids).values()) > 1 and all(len(set(ids[i:i + 5])) == 5 for i in range(len(ids) - 5))


def test_rows_with_any_column_names_pass(docs):
    odd = docs.withColumnsRenamed({"size": "_kept", "shard": "_rows", "hash": "_row_key"})
    for left in (copies.drop_copies(odd), similar_texts.one_of_each_class(odd)):
        assert left.columns == odd.columns and left.count() > 0


def test_mix_of_odd_rows(docs):
    rows = mixing.mix(docs, mixing.five_two_one).collect()
    assert len(rows) == len(odd_rows()) and all(0 <= r.copies <= 3 for r in rows)
    assert mixing.mix(docs.limit(0), mixing.five_two_one).count() == 0


def test_packing_round_trip(docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = packing.pack(docs, tokenizer_path, length=64).collect()
    fill = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id] and p.length > 0 and len(p.ids) == 4 * p.length
        fill[p.sequence_id] += p.length
    assert sorted(fill.values())[1:] == [64] * (len(fill) - 1)
    stream = np.frombuffer(b"".join(p.ids for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))), "<u4")
    texts, start = Counter(), 0
    for end in np.flatnonzero(stream == 1).tolist():
        texts[tuple(stream[start:end].tolist())] += 1
        start = end + 1
    assert texts == Counter(tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in odd_rows())


def test_token_counts(docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs, tokenizer_path, limit=100, huge=500).collect())
    expected = Counter()
    for doc_id, text, _ in odd_rows():
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected[(doc_id, len((text or "").encode()), n, n > 100)] += 1
    assert got == expected


def test_spliced_counts_equal_whole_counts(tokenizer_path):
    encoder = encoding.text_encoder(encoding.read_definition(tokenizer_path))
    rng = random.Random(2)
    texts = ["a" * 3000, " " * 2000, "\n \n" * 500, "it's <|endoftext|> " * 100, "日本語" * 500, "", prose(7, 400),
             "".join(rng.choice(["a", "b", " ", "'", "\n", "1", "é", "<|endoftext|>"]) for _ in range(3000))]
    for text in texts:
        whole = len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert all(token_counts.count_spliced(encoder, text, *sizes) == whole for sizes in ((64, 8), (300, 16)))
        assert len(encoder.encode([text])[0]) == 4 * whole


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (3, None, None), (4, "http://c/\n", ""),
            (None, "http://d/", "<p>\r\n\r\né日</p>"), (5, "http://e/", "x" * 100_000), (5, "http://e/", "x" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = str(tmp_path / "warc")
    listed = archives.archive_pages(pages, folder)
    got = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, bytes(r.payload))
                  for r in archives.read_archives(listed, folder).collect())
    expected = Counter()
    for page_id, _, html in rows:
        payload, other = (html or "").encode(), {1: 2, 3: 4}.get(page_id)
        expected[(page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                  "revisit" if other else "response", other, b"" if other else payload)] += 1
    assert got == expected
    assert archives.archive_pages(pages.limit(0), folder).count() == 0


def test_main_text_follows_markup():
    page = ('<html><head><title>no</title></head><body><nav>Menu</nav><header>Site</header><article><header><h1>Title'
            '</h1></header><p>One &lt;two&gt;\n <i>thr</i>ee<p>four<br>five<div class="ad-box">Buy</div>'
            '<section id="comments">First!</section><script>var x="</p>"</script></article><footer>end')
    blocks = main_text.text_blocks(page)
    assert [blocks[i][1] for i in main_text.main_blocks(blocks)] == ["Title", "One <two> three", "four five"]


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>Text</article></div>',
    '<article class="post has-comments">Text</article>',
    '<div class="sidebar">Side<main>Text</main></div>',
    '<article class="share">Text</article>',
    '<div class="content has-sidebar">Text</div>',
    '<form id="page"><div class="menu">Menu</div><div>Text</div></form>',
    '<form><div>Chrome of the page</div><article>Text<form>Ok</form></article></form>',
    '<main><form>Text</form></main>',
    '<article>Text<div id="comments"><article>First!</article></div></article>',
    '<div>Text</div><form>Ok</form><div class="site-footer">End</div><aside><article>Teaser</article></aside>'])
def test_names_and_forms_do_not_hide_the_main_text(page):
    blocks = main_text.text_blocks(f"<body>{page}</body>")
    assert [blocks[i][1] for i in main_text.main_blocks(blocks)] == ["Text"]


def test_repeated_runs_leave_pages_without_article_markup(spark):
    notice = " ".join(f"notice{i}" for i in range(30))
    shared = " ".join(f"quote{i}" for i in range(30))
    rows = [(i, "http://h/x", f"<div>{prose(i, 40)}</div><div>{notice}</div>") for i in range(5)]
    rows += [(10 + i, "http://h/y", f"<article><p>{prose(50 + i, 30)}</p><p>{shared}</p></article>") for i in range(5)]
    rows += [(20, None, None), (21, "http://other/", f"<div>{notice}</div>")]
    text = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(text[i] == prose(i, 40) for i in range(5))
    assert all(text[10 + i].endswith(shared) for i in range(5))
    assert text[20] == "" and text[21] == notice


def test_an_article_at_several_addresses_keeps_its_text(spark):
    story, notice = prose(8, 200), " ".join(f"notice{i}" for i in range(30))
    rows = [(i, f"http://h/{i}", f"<div>{story}</div><div>{i}</div>") for i in range(3)]
    rows += [(10 + i, "http://h/x", f"<div>{prose(20 + i, 60)}</div><div>{notice}</div>") for i in range(3)]
    text = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(text[i] == f"{story}\n{i}" and text[10 + i] == prose(20 + i, 60) for i in range(3))


@pytest.mark.parametrize("part", ["<a ", "<div>", "<!", "<head>", '<a "', "</p><div>", "<script", "<p '"])
def test_odd_pages_are_read_in_time_that_grows_with_their_length(part):
    start = time.process_time()
    main_text.text_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


def test_repeated_words_leave_blocks_that_also_hold_unique_text(spark):
    notice = " ".join(f"notice{i}" for i in range(33))
    own = {i: (" ".join(f"a{i}x{k}" for k in range(7 + i)), " ".join(f"b{i}x{k}" for k in range(45))) for i in range(5)}
    rows = [(i, "http://h/x", f"<div>{a}<br>{notice}<br>{b}</div>") for i, (a, b) in own.items()]
    rows += [(9, "http://other/", rows[0][2])]
    text = {r.page_id: r.text for r in main_text.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(text[i] == f"{a} {b}" for i, (a, b) in own.items())
    assert text[9] == f"{own[0][0]} {notice} {own[0][1]}"


def test_every_shared_run_is_found(spark):
    rng = random.Random(4)
    rows = []
    for i in range(60):
        words = [rng.choice("abc") for _ in range(rng.randrange(60))]
        cut = rng.randrange(len(words) + 1)
        tag = "article" if i % 3 == 0 else "div"
        rows.append((i, "http://h/", f"<{tag}>{' '.join(words[:cut])}<p>{' '.join(words[cut:])}</{tag}>"))
    for run in (1, 4, 5):
        pages = defaultdict(set)
        for i, _, html in rows:
            words = re.sub("<[^>]*>", " ", html).split()
            for k in range(len(words) - run + 1):
                pages[tuple(words[k:k + run])].add((html, i % 3 == 0))
        expected = {}
        for i, _, html in rows:
            words = re.sub("<[^>]*>", " ", html).split()
            gone = {k + j for k in range(len(words) - run + 1) for j in range(run)
                    if len(found := pages[tuple(words[k:k + run])]) >= 3 and 2 * sum(a for _, a in found) < len(found)}
            left = [w for k, w in enumerate(words) if k not in gone]
            expected[i] = words if 10 * len(left) < len(words) else left  # almost all shared: the text itself
        got = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), run=run).collect()
        assert {r.page_id: r.text.split() for r in got} == expected


def test_classifier_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    scored = compression_quality.document_scores(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    good = scored[scored.quality == 1].score.to_numpy()
    bad = scored[scored.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert scored.score.between(0, 1).all()


def test_long_texts_are_judged_like_short_ones():
    def text(kind: str, seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join(f"{kind}{rng.randrange(2000)}" for _ in range(n))
    model = compression_quality.learn([text("calm", i, 400) for i in range(60)], [text("loud", i, 400) for i in range(60)])
    for kind in ("calm", "loud"):
        short, long = compression_quality.differences(model, [text(kind, 99, 400), text(kind, 98, 40_000)])
        assert 0.8 < long / short < 1.25


def test_classifier_learns_from_whole_texts(spark):
    """Made-up texts that begin alike and differ only after 5,000 characters."""
    def text(i: int) -> str:
        rng = random.Random(i)
        start = " ".join(f"same{rng.randrange(300)}" for _ in range(800))
        return start + " ".join(f"{'calm' if i % 2 else 'loud'}{rng.randrange(500)}" for _ in range(1500))
    df = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    model = compression_quality.fit_on_labels(df, df.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    scored = compression_quality.score(df, model, extra=[compression_quality.held_out().alias("held")]).filter("held").collect()
    assert scored and all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_classifier_without_examples(docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    left = compression_quality.good_documents(docs, labels)
    assert left.columns == docs.columns and left.count() == docs.count()
