"""The corpus operators against brute force on small tables built here."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from docweave.llm import (bpe, chat, links, mixing, passages, rules, secret_scan, simhash,
                          toxicity, vectors, warc)

WORDS = [f"w{i}" for i in range(400)]
# Odd texts made up for the tests.
ODD = [None, "", " \n\t ", "one", "a a a a a a", "x" * 3000, "tab\tand  spaces \n\n end ",
       "é日本語 🎉 ok", "don't <|endoftext|> stop"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS, n))


def table(spark, texts, **more):
    rows = [(i, t, *[more[k][i] for k in more]) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} {'int' if k == 'toxic' else 'string'}" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")


def groups(ids, pairs):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, x) for x in range(101, 130)] + [(7, 7)]
    found = links.connected_components(spark.createDataFrame(edges, "a long, b long"))
    got = {r["id"]: r["component_id"] for r in found.collect()}
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)}


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = [prose(rng, 120) for _ in range(30)]
    near = [t.replace(t.split()[5], "changed", 1) for t in base for _ in range(2)]
    texts = [*base, *near, *base[:5], *ODD]
    got = {r["id"]: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    marks = {i: r["fingerprint"] & (2**64 - 1) for i, r in got.items()}
    pairs = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    assert {i: r["component_id"] for i, r in got.items()} == groups(marks, pairs)
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_segment_radii_miss_no_pair():
    rng = np.random.default_rng(2)
    for max_bits in range(7):
        masks = simhash.segment_masks(max_bits)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, max_bits, replace=False))
            assert any(flips & mask in changes for _, mask, changes in masks)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(300, 16))
    near = base[:120] + 0.1 * rng.normal(size=(120, 16))
    x = np.concatenate([base, near, near[:10]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["id"]: (r["n_links"], r["component_id"])
           for r in vectors.near_duplicate_vectors(df).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = groups(range(len(x)), np.argwhere(np.triu(near)).tolist())
    right = sum(got[i] == (near[i].sum(), want[i]) for i in range(len(x)))
    assert right >= 0.98 * len(x)
    assert all(got[1000 + i] == (0, 1000 + i) for i in range(len(odd)))


def test_vectors_of_every_length_link_with_their_own(spark):
    rng = np.random.default_rng(14)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(100)]
    rows += [(100 + i, rng.normal(size=24).tolist()) for i in range(40)]
    rows += [(200 + i, [x + 0.001 * (i % 2) for x in rows[i][1]]) for i in range(140)]
    rows += [(500, [1.0]), (501, [2.0]), (502, [1.0, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r["id"]: (r["n_links"], r["component_id"])
           for r in vectors.near_duplicate_vectors(df).collect()}
    assert all(got[i] == got[200 + i] == (1, i) for i in range(140))
    assert (got[500], got[501], got[502]) == ((1, 500), (1, 500), (0, 502))


def test_archives_read_back_and_refer_to_the_first_copy(spark):
    long = "<p>" + "ü" * 300_000
    pages = [(0, None, None), (1, "http://a.example/ b\r\nX: y", "short"), (2, None, "short"),
             (5, "u", long), (4, "u", long), (9, "u", "x" * 100), (8, "u", "x" * 100)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(
        warc.plan_records(df), links.new_run_dir(spark, "warc")), chunk_bytes=65_536).collect()
    payloads = defaultdict(bytes)
    for r in sorted(chunks, key=lambda r: r["chunk"]):
        one = int(re.search(r"\d+", r["record_id"])[0])
        payloads[one] += r["data"]
        assert len(r["data"]) <= 65_536
        if r["record_type"] == "response":
            assert r["digest"] == hashlib.sha256(payloads[one]).hexdigest()
    last = {r["record_id"]: r for r in chunks if r["is_last"]}
    assert len(last) == len(pages)
    for one, _, html in pages:
        r, raw = last[f"<urn:page:{one}>"], (html or "").encode()
        assert (r["digest"], r["payload_bytes"]) == (hashlib.sha256(raw).hexdigest(), len(raw))
        first = {5: 4, 9: 8}.get(one)
        assert r["refers_to"] == (first and f"<urn:page:{first}>")
        assert payloads[one] == (b"" if first else raw)


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_limits(spark):
    rng = np.random.default_rng(4)
    clean = [prose(rng, 80) for _ in range(60)]
    texts = [*clean, " ".join(w + "%%" for w in clean[0].split()), "same line\n" * 60,
             "a b c d\na b c\n\nx a b c", *ODD]
    df = table(spark, texts, lang=["en"] * 63 + [None] * len(ODD), source=["s"] * len(texts))
    got = {r["id"]: r for r in rules.judge_quality(df).collect()}
    for i, t in enumerate(texts):
        assert tuple(got[i][1:6]) == brute_counts(t), t
    assert all(got[i]["kept"] for i in range(60))
    assert not got[60]["kept"] and not got[60]["base_failed"] and got[61]["base_failed"]


def test_repeated_words_stand_out_where_a_source_has_none(spark):
    rng = np.random.default_rng(16)
    texts = [" ".join(rng.permutation(WORDS)[:100]) for _ in range(60)]
    texts.append(" ".join([*WORDS[:55], *WORDS[60:69] * 5]))
    df = table(spark, texts, lang=["en"] * 61, source=["s"] * 61)
    got = {r["id"]: r for r in rules.judge_quality(df).collect()}
    assert got[60]["n_repeat_words"] == 45 and not got[60]["base_failed"]
    assert [got[i]["kept"] for i in range(61)] == [True] * 60 + [False]


def test_secret_spans_and_redaction(spark):
    # Made-up credentials.
    key, mark = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [f"my Password: 'hunter2hunter2' and {key}; {mark}!", "secret=token: abcdefghij",
             f"é🎉 api_key={mark}", *ODD]
    from pyspark.sql import functions as F
    df = table(spark, texts)
    found = secret_scan.scan_secrets(df)
    got = {r["id"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in found.collect()}
    text = texts[0]
    assert got[0] == [(text.index("Password"), 0, text.index("' and")),
                      (text.index(key), 1, text.index(";")), (text.index(mark), 2, text.index("!"))]
    assert got[1] == [] and [s[1] for s in got[2]] == [0, 2]
    clean = {r["doc_id"]: r["t"] for r in df.join(found, F.col("doc_id") == F.col("id")).select(
        "doc_id", secret_scan.redact(F.col("text"), F.col("spans")).alias("t")).collect()}
    assert clean[0] == "my [SECRET]' and [SECRET]; [SECRET]!" and clean[2] == "é🎉 [SECRET]"
    assert clean[3] is None and clean[4] == ""


def test_random_strings_without_a_known_pattern_are_found(spark):
    # Made-up credentials and identifiers.
    rng = np.random.default_rng(11)
    letters = secret_scan.ALPHABET
    kinds = [letters[:62], letters[:26] + letters[52:62], letters[26:62], letters[:64]]
    names = ["customer", "order", "total", "index", "value", "account", "number", "state",
             "report", "in", "2024", "for", "every", "country", "and", "month"]
    tokens = ["".join(rng.choice(list(kinds[i % 4]), 36)) for i in range(200)]
    plain = ["_".join(rng.choice(names, 5)) + "_2" for _ in range(200)]
    texts = [f"{' '.join(rng.choice(names, 40))} {x} {' '.join(rng.choice(names, 9))}"
             for x in tokens + plain]
    got = {r["id"]: [s["value"] for s in r["spans"]]
           for r in secret_scan.scan_secrets(table(spark, texts)).collect()}
    assert sum(got[i] == [x] for i, x in enumerate(tokens)) >= 196
    assert sum(got[200 + i] == [] for i in range(200)) >= 196


def test_ordinary_strings_are_learned_from_whole_texts(spark):
    # Made-up words, the odd ones only late in long texts.
    texts = ["plain words " * 200 + "zqxj vkwq " * 50] * 20 + ["see zqxj_vkwq_zqxj_vkwq_zqxj2"]
    found = secret_scan.scan_secrets(table(spark, texts)).collect()
    assert [r["id"] for r in found if r["spans"]] == []


def test_markov_models_tell_random_strings_from_identifiers(spark):
    rng = np.random.default_rng(5)
    letters = np.array(list(secret_scan.ALPHABET[:62]))
    names = ["customer", "order", "total", "index", "value", "account", "number", "state"]
    noise = ["".join(rng.choice(letters, 24)) for _ in range(400)]
    plain = ["_".join(rng.choice(names, 3)) for _ in range(400)]
    rows = [(t, k) for k, xs in ((1, noise), (0, plain)) for t in xs]
    model = secret_scan.train_markov(spark.createDataFrame(rows[:300] + rows[-300:],
                                                           "text string, is_secret int"))
    from pyspark.sql import functions as F
    held = spark.createDataFrame(rows[300:500], "text string, is_secret int").select(
        "is_secret", secret_scan.randomness(F.col("text"), model).alias("r")).collect()
    assert np.mean([(r["r"] > 0) == bool(r["is_secret"]) for r in held]) > 0.97


def test_mix_meets_targets_by_whole_documents(spark):
    rng = np.random.default_rng(6)
    texts = [prose(rng, int(n)) for n in rng.integers(1, 300, 400)] + ODD
    source = [["a", "b", "c", None][int(k)] for k in rng.integers(0, 4, len(texts))]
    df = table(spark, texts, source=source)
    plan = mixing.plan_mix(df, [5, 2, 1], total_ratio=1.5)
    got = plan.toPandas().set_index("id").sort_index()
    assert got["copies"].between(0, 2).all()
    got["source"], got["taken"] = pd.Series(source).fillna("~"), got["size"] * got["copies"]
    for _, rows in got.groupby("source"):
        assert abs(rows["taken"].sum() - rows["target"].iloc[0]) <= 1
        assert rows["target"].iloc[0] <= 2 * rows["size"].sum() + 1e-6
    assert abs(got.groupby("source")["target"].first().sum() - 1.5 * got["size"].sum()) < 1e-3
    assert mixing.mix(df, [5, 2, 1], 1.5).count() == got["copies"].sum()


def test_budget_is_met_exactly_when_it_can_be():
    rng = np.random.default_rng(7)
    for _ in range(40):
        sizes = np.unique(rng.integers(0, 60, 12))
        counts = rng.integers(1, 6, len(sizes))
        budget = int(rng.integers(0, sizes @ counts + 1))
        take = mixing.fit_budget(sizes, counts, budget)
        sums = {0}
        for s, c in zip(sizes.tolist(), counts.tolist()):
            sums = {x + s * k for x in sums for k in range(c + 1)}
        assert (take <= counts).all() and sizes @ take <= budget
        assert budget - sizes @ take <= budget - max(s for s in sums if s <= budget) + 2


def test_budgets_of_few_long_documents():
    take = mixing.fit_budget(np.array([20_000, 30_001, 40_000]), np.ones(3, np.int64), 50_001)
    assert take.tolist() == [1, 1, 0]
    rng = np.random.default_rng(5)
    for _ in range(40):
        sizes = np.unique(rng.integers(5_000, 90_000, 9))
        budget = int(rng.integers(0, sizes.sum()))
        take = mixing.fit_budget(sizes, np.ones(len(sizes), np.int64), budget)
        sums = {0}
        for s in sizes.tolist():
            sums |= {x + s for x in sums}
        assert (take <= 1).all() and sizes @ take == max(s for s in sums if s <= budget)


def test_nearest_examples_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    counts = [toxicity.stems(prose(rng, 30) + (" nasty" * int(i % 3 == 0))) for i in range(300)]
    index = toxicity.ExampleIndex.fit(range(300), [i % 3 == 0 for i in range(300)], counts,
                                      min_association=0.5)
    full = np.zeros((300, len(index.terms)))
    for i, c in enumerate(counts):
        at, w = index._vector(c, index.terms, index.idf)
        full[i, at] = w
    for i in range(0, 300, 7):
        _, cosine = index.nearest(counts[i], 10)
        want = np.sort(full @ full[i])[::-1][:10]
        assert np.allclose(cosine, want[:len(cosine)])
    df = table(spark, ["so nasty here", "plain words", *ODD])
    scores = {r["id"]: r["score"] for r in toxicity.score_texts(df, index).collect()}
    assert scores[0] > 0.8 and all(0 <= s <= 1 for s in scores.values())


@pytest.mark.parametrize("bad, good, letters", [
    ("坏蛋", "好人", "天地日月山水火木金土上下左右大小多少"),
    ("คนเลว", "คนดีมาก", "กขคงจชซญดตถทนบปผพ"),
    ("motherpest", "motherland", "abcdefgh"),
])
def test_every_part_of_a_run_of_letters_counts(bad, good, letters):
    # Made-up clauses; the word that decides stands in the middle of a run of letters.
    rng = np.random.default_rng(15)

    def clause(word):
        if word.isascii():
            return f"{prose(rng, 5)} {word} {prose(rng, 5)}"
        return "".join(rng.choice(list(letters), 12)) + word + "".join(rng.choice(list(letters), 9))

    counts = [toxicity.stems(clause(bad if i % 3 == 0 else good)) for i in range(300)]
    index = toxicity.ExampleIndex.fit(range(300), [i % 3 == 0 for i in range(300)], counts)
    assert all(index.score(toxicity.stems(clause(bad)), 25)[0] > 0.5 for _ in range(20))
    assert all(index.score(toxicity.stems(clause(good)), 25)[0] < 0.5 for _ in range(20))


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.read(path)
    rng = np.random.default_rng(9)
    marks = list("ab eE'sl\n\t.,!?12éß日🎉　\x85\x1c")
    texts = ODD + ["".join(rng.choice(marks, 60)) for _ in range(300)] + ["ab" * 4000]
    encoded = bpe.encode(table(spark, texts), vocabulary)
    got = {r["doc_id"]: (r["ids"], r["text"]) for r in bpe.decode(
        encoded.selectExpr("*", "ids AS tokens"), vocabulary, "tokens").collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text


def test_decoding_can_keep_the_ids(spark):
    vocabulary = bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"],
                                                  "byte_bpe_50k.json"))
    encoded = bpe.encode(table(spark, ODD), vocabulary)
    found = bpe.decode(encoded, vocabulary, keep_ids=True)
    assert found.columns == ["doc_id", "ids", "text"]
    ids = {r["doc_id"]: r["ids"] for r in encoded.collect()}
    assert {r["doc_id"]: (r["ids"], r["text"]) for r in found.collect()} == {
        i: (ids[i], text or "") for i, text in enumerate(ODD)}


def test_repeated_passages_equal_brute_force(spark):
    rng = np.random.default_rng(10)
    shared = [prose(rng, n) for n in (49, 50, 51, 90, 200)]
    texts = [f"{prose(rng, 40)} {p} {prose(rng, 30)}" for p in shared for _ in range(3)]
    texts += [prose(rng, 60) + " " + shared[3], ("again " * 80), *ODD]
    twice = prose(rng, 70)
    texts.append(f"{twice} {twice}")
    assert_passages_equal_brute_force(spark, texts)


def test_a_common_line_hides_no_repeated_passage(spark):
    rng = np.random.default_rng(12)
    line = prose(rng, 35)
    texts = [f"{prose(rng, 20)} {line} {prose(rng, 20)}" for _ in range(300)]
    for _ in range(150):
        own = f"{prose(rng, 20)} {line}"
        texts += [f"{prose(rng, 20)} {own} {prose(rng, 20)}" for _ in range(2)]
    assert_passages_equal_brute_force(spark, texts)


def assert_passages_equal_brute_force(spark, texts):
    seen, words = defaultdict(set), [(t or "").split() for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - 49):
            seen[tuple(w[k:k + 50])].add(i)
    want = {(i, j) for i, w in enumerate(words) for k in range(len(w) - 49)
            if len(seen[tuple(w[k:k + 50])]) > 1 for j in range(k, k + 50)}
    got = {(r["id"], j) for r in passages.repeated_passages(table(spark, texts)).collect()
           for j in range(r["first_word"], r["end_word"])}
    assert got == want


def test_long_repetitive_stretches_are_reported_whole(spark):
    rng = np.random.default_rng(13)
    line = prose(rng, 12)
    texts = [f"{prose(rng, 30)} {'again ' * n} {prose(rng, 30)}" for n in (1000, 1000, 700)]
    texts += [f"{prose(rng, 30)} {(line + ' ') * n} {prose(rng, 30)}" for n in (17_000, 90, 90)]
    assert_passages_equal_brute_force(spark, texts)


@pytest.mark.parametrize("text", [r"\### Assistant: </turn> ok", "\\", "</turn>\n### user: x", ""])
def test_template_reads_back_its_own_control_strings(text):
    template = chat.Template()
    piece, start, end = template.write("us:er", text)
    assert list(template.read(piece * 2)) == [("us:er", text)] * 2
    assert template.unescape(piece[start:end]) == text


def test_conversations_are_checked_and_masked(spark):
    # Made-up chat turns, one conversation out of order.
    turns = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None),
             (2, 1, "assistant", "c"), (None, None, None, None)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    assert got[1]["turns_sha256"] == hashlib.sha256(b"user\na\nassistant\nb\n").hexdigest()
    assert (got[1]["in_order"], got[2]["in_order"]) == (True, False)
    assert (got[2]["n_turns"], got[2]["loss_chars"]) == (2, 1) and got[None]["n_turns"] == 1
