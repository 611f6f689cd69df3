"""Each corpus operator against a plain version, on small rows that include NULLs, empty and
long texts, ties, repeated rows and columns whose names clash."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tablekit.llm import chat, licences, mixing, packing, pii, quality, sharding, simhash, topk, toxicity

SCHEMA = "doc_id long, text string, source string, id string, size int, code string, node int"
WORDS = "the river runs past old stone mills and then turns north under a grey sky full of birds".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def tables(spark):
    """Invented documents; the columns after ``source`` only clash with names used inside."""
    rng = np.random.default_rng(3)
    texts = [None, "", "  \n ", "One", "Two words", "x" * 5000, "a b " * 30000, "Ünï ცö <|endoftext|> 🎉 ok.\n\nok", "1.2.3.4 " * 20]
    texts += ["\n".join(sentence(rng, int(rng.integers(3, 40))) for _ in range(6)) for _ in range(60)]
    copy = texts[20]
    texts += [copy] * 12 + [copy.replace("river", "rivers", 1), copy + " End"]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "q", 1, "c", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), texts


@pytest.fixture(scope="module")
def docs(spark):
    return tables(spark)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, bits):
    group = list(range(len(codes)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(codes)):
        for j in range(i):
            if bin(codes[i] ^ codes[j]).count("1") <= bits:
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(codes))]


@pytest.mark.parametrize("group_limit", [500_000, 5])
def test_near_duplicates(docs, empty, group_limit):
    df, texts = docs
    codes = [plain_fingerprint(t) for t in texts]
    found = {r[0]: (int(r[1], 16), r[2]) for r in simhash.near_duplicates(df, group_limit=group_limit).collect()}
    assert found == {i: (c, g) for i, (c, g) in enumerate(zip(codes, plain_components(codes, 3), strict=True))}
    assert simhash.near_duplicates(empty).collect() == []


def test_gray_tree_finds_all_components():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 2**64, 400, dtype=np.uint64)
    for i in range(1, 250):
        flips = np.uint64(sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(1, 6)))))
        codes[i] = codes[i // 3] ^ flips
    codes = np.unique(codes)
    a, b = simhash.spanning_links(np.arange(len(codes)), codes, np.zeros(len(codes), dtype=np.int64), 3)
    least = dict(zip(a.tolist(), b.tolist(), strict=True))
    assert [least.get(i, i) for i in range(len(codes))] == plain_components([int(c) for c in codes], 3)


def test_packing_is_an_exact_round_trip(docs, empty):
    df, texts = docs
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(df, path, length=256).collect()
    from tokenizers import Tokenizer

    tokenizer, got = Tokenizer.from_file(path), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got.get(p.doc_id, b"")) // 4 and p.length * 4 == len(p.ids)
        got[p.doc_id] = got.get(p.doc_id, b"") + bytes(p.ids)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(got[i], "<u4").tolist() == ids
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in filled.values())
    assert max(filled.values()) <= 256 and padding < 0.05 * sum(filled.values())
    assert packing.pack_documents(empty, path).collect() == []


def test_cuts_have_least_cost():
    rng = np.random.default_rng(1)
    n, length = 400, 64
    ends, sentences = np.unique(rng.integers(1, n, 8)), np.unique(rng.integers(1, n, 20))
    ends = np.append(ends, n)
    cuts = packing.cut_points(ends, sentences, n, length, final=False)
    price = {int(p): packing.WORD_CUT for p in range(0, n, packing.STRIDE)}
    price |= {int(p): packing.SENTENCE_CUT for p in sentences} | {int(p): 0.0 for p in ends}
    best = {0: 0.0}
    for p in sorted(price):
        if p:
            best[p] = min(best[q] + length - (p - q) for q in best if p - q <= length) + price[p]
    cost = sum(length - (b - a) + price[b] for a, b in zip([0, *cuts], cuts, strict=False))
    assert cost == best[cuts[-1]] == min(c for p, c in best.items() if p >= n - length)


def test_smallest_capacity():
    rng = np.random.default_rng(2)
    for shards in (1, 3, 7):
        sizes = rng.integers(1, 50, 9)
        cuts = [0, *sharding.contiguous_cuts(sizes, shards).tolist(), len(sizes)]
        worst = max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:], strict=False))

        def least(start, left):
            if left == 1:
                return sizes[start:].sum()
            return min(max(sizes[start:k].sum(), least(k, left - 1)) for k in range(start, len(sizes) + 1))

        assert worst == least(0, shards)


def test_shards(docs, empty):
    df, texts = docs
    rows = sharding.shard_documents(df, shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of = {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty).collect() == []


def test_mixing(docs, empty):
    df, texts = docs
    first, again = ({r.doc_id: r for r in mixing.mix_sources(d).collect()} for d in (df, df.repartition(3)))
    assert first == again and len(first) == len(texts)
    source = {r.doc_id: r.source for r in df.collect()}
    for name in set(source.values()):
        own = [r for i, r in first.items() if source[i] == name]
        assert sum(r["size"] for r in own) == own[0].source_size
        # One document of the table is larger than the others together; half of it bounds any miss.
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own) / 2 + 1
        assert all(r.taken <= 3 * r["size"] for r in own)
    assert mixing.mix_sources(empty).collect() == []


def test_budget_is_met_as_nearly_as_can_be():
    rng = np.random.default_rng(4)
    for _ in range(40):
        lengths, counts = np.unique(rng.integers(1, 40, 4)), None
        counts = rng.integers(1, 4, len(lengths))
        budget = int(rng.integers(0, (lengths * counts).sum() + 1))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        start = np.array([int(c) * budget // int((lengths * counts).sum()) for c in counts])
        sums = {0}
        for size, free in zip(lengths, counts - start, strict=True):
            sums = {s + size * k for s in sums for k in range(free + 1)}
        nearest = min(abs(int((start * lengths).sum()) + s - budget) for s in sums)
        assert abs(int((taken * lengths).sum()) - budget) == nearest


def test_targets_are_shared_anew_above_the_limit():
    targets = mixing.share_targets({"b": 10, None: 100, "a": 10}, (5, 2, 1), 3)
    assert targets == {"a": 30.0, "b": 30.0, None: 60.0}


def test_quality_measures(docs, empty):
    df, texts = docs
    rows = {r.doc_id: r for r in quality.apply_quality_rules(df).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if often[window] > 1:
                covered |= {k, k + 1, k + 2}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert rows[i].base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.apply_quality_rules(empty).collect() == []


def test_boilerplate_goes_and_copies_stay(spark):
    rng = np.random.default_rng(6)
    invented = lambda: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(60))
    menu = "Home | News | Contact " + "menu " * 10
    original = f"{invented()}\n{invented()}"
    texts = [f"{menu}\n{invented()}" for _ in range(30)] + [original] * 40 + [f"{menu}\n" + "menu " * 45 + "\nshort"]
    df = spark.createDataFrame([(i, t, "host") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    ruled = quality.apply_quality_rules(df)
    kept = {r.doc_id for r in ruled.where("kept").collect()}
    assert kept == set(range(70))
    cleaned = quality.remove_boilerplate(df.join(ruled.select("doc_id", "boilerplate"), "doc_id"))
    after = {r.doc_id: r.text for r in cleaned.collect()}
    assert after[0] == texts[0].split("\n")[1] and after[35] == original


def test_pages_with_a_long_menu_count_each(spark):
    rng = np.random.default_rng(7)
    menu = "\n".join(sentence(rng, 30) for _ in range(12))
    pages = [f"{menu}\n{sentence(rng, 20)}" for _ in range(40)]
    # Near copies of one article: a made-up word replaces another, each time in another place.
    article = [f"w{i}x" for i in range(400)]
    for i in range(40):
        words = [*article[: i * 10], "changed", *article[i * 10 + 1 :]]
        pages.append("\n".join(" ".join(words[k : k + 40]) for k in range(0, 400, 40)))
    df = spark.createDataFrame([(i, t, "host") for i, t in enumerate(pages)], "doc_id long, text string, source string")
    ruled = {r.doc_id: r for r in quality.apply_quality_rules(df).collect()}
    lines = {quality.line_hash(line) for line in menu.split("\n")}
    assert all(set(ruled[i].boilerplate) == lines and not ruled[i].kept for i in range(40))
    assert all(ruled[i].boilerplate == [] and ruled[i].kept for i in range(40, 80))


def test_repeated_lines_go_in_large_hosts_too(spark):
    notice = "All our offers end at midnight on Sunday"
    rows = [(i, f"{notice}\nOh well\nnote{i}x" if i < 25 else f"page{i}x", "host") for i in range(3000)]
    ruled = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {tuple(r.boilerplate) for r in ruled.where("doc_id < 25").collect()} == {(quality.line_hash(notice),)}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    data = np.floor(rng.normal(0, 9, (700, 6)) + rng.integers(0, 3, (700, 1)) * 20)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (None, [1.0] * 6), (903, [1.0])]
    vectors = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<double>")
    best = topk.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=7, block_rows=100)
    got = sorted(tuple(r) for r in best.collect())
    expected = []
    for q in range(0, 700, 20):
        scores = data @ data[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert got == expected
    assert topk.top_inner_products(vectors.where("false"), vectors).collect() == []


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults from two stems that the held-out texts use in other forms.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(900):
        words = rng.choice(WORDS, int(rng.integers(10, 80))).tolist()
        if i % 3 == 0:
            words.insert(int(rng.integers(0, len(words))), str(rng.choice(["grubl", "snark"])) + "".join(rng.choice(list("aeiou"), 3)))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    rows += [(900, None, None), (901, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(df.drop("toxic"), df.where("doc_id < 600")).collect()
    assert len(scored) == 902 and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scored if 600 <= r.doc_id < 900]
    assert np.mean(right) > 0.95
    assert toxicity.score_toxicity(df.where("false"), df.where("false")).collect() == []


def test_licences(spark, empty):
    mit = next(t for n, t in licences.KNOWN_TEXTS if n == "MIT" and len(t) > 500)
    changed = mit.upper().replace("<year> <copyright holders>".upper(), "2020 A. Writer").replace("LICENSE", "LICENCE").replace("\n", "  \n")
    rows = [(1, changed), (2, "Some text.\nreleased under the MIT licence"), (3, None), (4, ""), (5, "A licence to print money"), (5, "...")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.notices) for r in found if r.doc_id < 5) == [(1, "MIT", []), (2, None, ["MIT"]), (3, None, []), (4, None, [])]
    assert len(found) == 6 and licences.scan_licences(empty).collect() == []


def test_full_licences_and_usual_notices(spark):
    full = {t[0]: t[1] for t in licences.known_texts() if len(t[1]) > 1000}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"} <= set(full)
    named = full["BSD-3-Clause"].replace("name of the copyright holder", "name of Example Labs").replace("3. Neither", "* Neither")
    texts = [*full.values(), named, "Some text.\nThis project is licensed under the terms of the Apache License 2.0."]
    rows = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].licence for i in range(len(texts))] == [*full, "BSD-3-Clause", None]
    assert rows[len(texts) - 1].notices == ["Apache-2.0"]


@pytest.mark.parametrize("line", ["Copyright Jane Doe", "Copyright The Example Authors", "Copyright (c) 2020 Jane Doe\nAll rights reserved."])
def test_lines_that_name_a_holder_do_not_count(line):
    mit = next(t for n, t in licences.KNOWN_TEXTS if n == "MIT" and len(t) > 500)
    assert licences.digest(mit.replace("Copyright (c) <year> <copyright holders>", line)) == licences.digest(mit)


def test_terms_about_copyright_stay_wherever_lines_break():
    for _, text in licences.known_texts():
        kept = "\n".join(line for line in text.split("\n") if not licences.HOLDER_LINE.match(line.lower()))
        broken = re.sub(r"[ \n]+(copyright [a-z])", r"\n\1", kept, flags=re.IGNORECASE)
        assert licences.canonical(broken) == licences.canonical(kept)


def test_best_reply_path(spark):
    # A made-up tree: 1 <- 2 <- 4 <- 5 and 1 <- 3; the path over 3 has the highest sum.
    rows = [(7, 1, None, 1.0, "user", "hi"), (7, 2, 1, 0.0, "assistant", "a"), (7, 3, 1, 9.0, "assistant", "b<|im_end|>"), (7, 4, 2, 1.0, "user", None), (7, 5, 4, 1.0, None, "d")]
    nodes = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    made = {r.path_rank: r for r in chat.format_conversations(nodes, paths=2).collect()}
    assert chat.read_turns(made[1].formatted) == [("user", "hi"), ("assistant", "b<|im_end|>")]
    assert chat.read_turns(made[2].formatted) == [("user", "hi"), ("assistant", "a"), ("user", ""), ("", "d")]
    (span,) = made[1].loss
    assert chat.unescape(made[1].formatted[span.start : span.end]) == "b<|im_end|>"
    assert chat.format_conversations(nodes.where("false")).collect() == []


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|x<|im_start|>", "\\n\n", "a\\", "<|im_end|>\n<|im_start|>user\n"])
def test_escapes_are_reversible(text):
    turns = [(text, text), ("assistant", text)]
    assert chat.read_turns(chat.format_turns(turns)[0]) == turns


def test_personal_data_spans(spark, empty):
    # Made-up personal data.
    card, wrong = "4539578763621486", "4539578763621487"
    texts = [f"é🎉 pay {card} or mail a.b@c.example.org_x@d.org" for _ in range(40)]
    texts += [f"card {wrong} here", "ip 300.1.1.1 and 10.0.0.255 call +1 (555) 010-9999", None, "", "9" * 60000 + " " + "a." * 30000, "a@b." * 2000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pii int").drop("pii")
    found = {r.doc_id: r for r in pii.find_spans(df, pii.span_model(spark)).withColumn("clean", pii.redacted(F.col("text"), F.col("pii"))).collect()}
    spans = {i: [(s.kind, texts[i][s.start : s.end]) for s in r.pii] for i, r in found.items() if texts[i]}
    assert spans[0] == [("email", "a.b@c.example.org"), ("email", "_x@d.org"), ("card", card)]
    assert spans[40] == [("number", wrong)] and found[40].clean == "card [NUMBER] here"
    assert spans[41] == [("ip", "10.0.0.255"), ("phone", "+1 (555) 010-9999")]
    assert found[0].clean == "é🎉 pay [CARD] or mail [EMAIL][EMAIL]"
    assert found[42].clean is None and found[43].pii == []
    assert pii.find_spans(empty, pii.span_model(spark)).collect() == []


def test_named_secrets_are_found_in_any_table(spark):
    # A made-up secret, phone number and long name.
    secret = 'token = "a1b2c3d4e5f6a7b8c9d0e1f2"'
    plain = [(i, f"see some_rather_long_function_name_{i}") for i in range(1, 30)]
    for rows in ([(0, secret)], [(0, secret), *plain], [(0, "phone 5550109999")]):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        found = {r.doc_id: r.pii for r in pii.find_spans(df, pii.span_model(spark)).collect()}
        assert len(found.pop(0)) == 1 and not any(found.values())


def test_trees_tell_personal_data_in_new_texts(spark):
    # Made-up texts other than those that the trees were fitted to.
    held_out = pii.made_up_texts(spark, rows=3000, seed=1)
    found = pii.find_spans(held_out, pii.span_model(spark)).select("personal", F.size("pii") > 0, F.exists("pii", lambda s: s["kind"].isin(*pii.GENERATORS)))
    rows = [tuple(r) for r in found.collect()]
    added = [personal for personal, _, more in rows if more]
    assert np.mean(added) > 0.95 and np.mean([hit for personal, hit, _ in rows if personal]) > 0.95
    long_words = spark.createDataFrame([("Im Jahr 1999 Donaudampfschifffahrtsgesellschaft und get_the_column_names_of_2_tables",)], "text string")
    assert pii.find_spans(long_words, pii.span_model(spark)).first().pii == []
    assert set("".join(pii.learn_spans(held_out.where("false")).accepted.values())) == {"0"}


def luhn(number):
    twice = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(twice) + sum(map(int, number[::-2]))) % 10 == 0


def test_verified_spans_equal_plain_patterns(spark):
    rng = np.random.default_rng(10)
    pieces = ["a.b", "@", "x-y", ".", "..", " ", "-", "4539578763621486", "4539 5787 6362 1486", "+1 (555) ", "+", "(", ")", "10.0.0.1", "256", "0", "7", "é", "_%", "c.org", "\n"]
    texts = ["".join(rng.choice(pieces, int(rng.integers(1, 14)))) for _ in range(1500)]
    digits = lambda m: re.sub("[^0-9]", "", m)
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_spans(df, pii.span_model(spark)).collect():
        found = [tuple(s) for s in row.pii if s.kind in plain]
        assert found == [(k, m.start(), m.end()) for k, (p, valid) in plain.items() for m in re.finditer(p, row.text) if valid(m[0])], row.text


def test_pages_given_twice_or_without_id_are_judged_alike(spark):
    rng = np.random.default_rng(12)
    invented = lambda n: " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(n))
    notice = invented(60)
    pages = [f"{notice}\n{invented(60)}" for _ in range(30)]
    rows = [(None if i == 3 else i // 2, t, "host") for i, t in enumerate(pages)] * 2
    ruled = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(ruled) == 60 and all(r.kept and r.boilerplate == [quality.line_hash(notice)] for r in ruled)


def test_short_lines_go_from_a_fixed_number_of_pages(spark):
    own = lambda i: "page" + "".join(chr(97 + int(d)) for d in str(i))
    for pages in (150, 3000):
        rows = [(i, f"Read more\n{own(i)}" if i < 120 else own(i), "host") for i in range(pages)]
        rows += [(pages + i, f"Oh well\n{own(pages + i)}", "host") for i in range(60)]
        ruled = quality.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
        gone = {tuple(r.boilerplate) for r in ruled.collect()}
        assert gone == {(), (quality.line_hash("Read more"),)}
