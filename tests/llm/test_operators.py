"""The document operators against plain restatements of what they promise, on small odd tables."""

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from staywise.llm import chain, fingerprints, pseudonyms, quality_model, quality_rules, secrets, toxicity
from staywise.llm.chain import ChainField, chains, fit
from staywise.llm.components import link_components
from staywise.llm.mixing import fair_targets, mix_sources
from staywise.llm.near_duplicates import VantageTree, _bands, group_near, near_duplicates, simhash
from staywise.llm.packing import pack_documents, places, plan
from staywise.llm.sharding import cut_positions, shard_documents
from staywise.llm.tables import word_count
from staywise.llm.tokens import Encoder
from staywise.llm.words import PLAIN, Words

SCHEMA = "doc_id long, text string, source string, size int, _group string, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    return [(i, t, f"s{n % 3}" if n % 4 else None, 7, "x", "y")
            for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))]


PROSE = [" ".join(f"w{(i * 7 + j * j) % 50}" for j in range(5 + i % 40)) for i in range(60)]
ODD = [None, "", "   \n\t", "one", "Zwölf Boxkämpfer jagen 𝒳 quer", "a  b \n c ", "x" * 70_000,
       "word " * 9000, "tab\tand\x0bfeed\x0c", "same text here now", "same text here now", *PROSE]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(rows(ODD), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


# Near duplicates

def slow_simhash(text, n=4):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(points, radius):
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if bin(int(a) ^ int(points[j])).count("1") <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def clustered(n, seed):
    """Random fingerprints, each followed by a walk of few changed bits."""
    random = np.random.default_rng(seed)
    points = list(random.integers(0, 2**63, n // 4, dtype=np.uint64))
    while len(points) < n:
        start = points[random.integers(len(points))]
        for bit in random.integers(0, 64, random.integers(1, 7)):
            start ^= np.uint64(1) << np.uint64(bit)
        points.append(start)
    return np.unique(np.array(points, np.uint64))


def test_simhash_is_the_majority_of_shingle_hashes():
    for text in ODD:
        assert simhash(text, 4) == slow_simhash(text)


def test_local_search_finds_every_link():
    points = clustered(1500, 1)
    assert list(group_near(points, 4)) == slow_groups(points, 4)


@pytest.mark.parametrize("bands", [1, 3, 5])
def test_trees_bring_every_close_pair_together(bands):
    points = clustered(400, 2)
    shared = set()
    for mask in _bands(bands):
        tree = VantageTree.build(points[::3], mask, 4 // bands, 4)
        for _, found in tree.shards(points):
            shared.update((i, j) for i in found for j in found if i < j)
    close = {(i, j) for i in range(len(points)) for j in range(i + 1, len(points))
             if int(points[i] ^ points[j]).bit_count() <= 4}
    assert close and close <= shared


@pytest.mark.parametrize("options", [{}, {"shard_rows": 8, "task_rows": 5}, {"bands": 2, "shard_rows": 8}])
def test_near_duplicate_groups(spark, odd, options):
    found = {r["doc_id"]: r for r in near_duplicates(odd, **options).collect()}
    prints = np.array([slow_simhash(t) for t in ODD], np.uint64)
    expected = slow_groups(prints, 4)
    assert [found[i]["component_id"] for i in range(len(ODD))] == expected
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(ODD))] == prints.tolist()


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = PROSE[20], PROSE[31], PROSE[42], PROSE[53]
    docs = spark.createDataFrame(rows([a, a, b, b, c, d, d, d], [7, 7, None, None, None, None, 5, 3]), SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs.repartition(3), "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"] or 0) for r in kept.collect()) == sorted([(a, 7), (b, 0), (c, 0), (d, 3)])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99)], "a long, b long")
    found = dict(link_components(links).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 100: 99}


# Pseudonyms. All personal values are made up for the test.

PERSONAL = ("Mail anna.b7@host.example or +1 (415) 555-0100, card 4111 1111 1111 1111, id 123-45-6789, "
            "ip 10.0.0.255, born 1980-02-29 and 31/12/1999; not 4111111111111112, 300.1.1.1 or 1980-02-31.")


def test_pseudonyms_keep_the_format_and_can_be_undone():
    made, found = pseudonyms.pseudonymise(PERSONAL, b"key")
    assert Counter(kind for kind, _, _ in found) == {"email": 1, "phone": 1, "card": 1, "ssn": 1, "ip": 1, "date": 2}
    assert re.sub(r"\d+", "9", made)[20:] == re.sub(r"\d+", "9", PERSONAL)[20:]
    assert made.endswith("not 4111111111111112, 300.1.1.1 or 1980-02-31.") and "anna" not in made
    card = re.search(r"card ([\d ]+)", made)[1].replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == card[-1]
    assert pseudonyms.restore(made, found, b"key") == PERSONAL


@pytest.mark.parametrize("text, kinds", [
    ("4111 1111 1111 1111 12/25", {"card": 1}),
    ("4111 1111 1111 1111 123", {"card": 1}),
    ("no 12 4111 1111 1111 1111", {"card": 1}),
    ("555-123-4567 2021-03-04", {"phone": 1, "date": 1}),
    ("555-123-4567-8901-22", {"phone": 1}),
    ("at 2021-03-04T10:00", {"date": 1}),
    ("on 03/25/2021, 25/03/2021", {"date": 2}),
])
def test_values_beside_other_digits_are_replaced(text, kinds):
    for key in (b"%d" % i for i in range(40)):
        made, found = pseudonyms.pseudonymise(text, key)
        assert Counter(k.partition("_")[0] for k, _, _ in found) == kinds and len(made) == len(text)
        assert not any(v in made for v in ("4111 1111 1111 1111", "555-123-4567", "2021-03-04", "03/25/2021", "25/03/2021"))
        assert pseudonyms.restore(made, found, key) == text


@pytest.mark.parametrize("value, contexts", [
    ("4111 1111 1111 1111", ["{}", "no 12 {}", "{} 12/25", "{} 123", "7 {} 9"]),
    ("555-123-4567", ["{}", "{} 2021-03-04", "{}-8901-22", "call {}."]),
    ("2021-03-25", ["{}", "{}T10:00", "555-123-4567 {}"]),
])
def test_a_value_has_one_pseudonym_in_every_context(value, contexts):
    for key in (b"%d" % i for i in range(300)):
        own = {pseudonyms.pseudonymise(c.format(value), key)[0][c.index("{}"):][:len(value)] for c in contexts}
        assert len(own) == 1 and value not in own


def test_a_day_has_one_pseudonym_in_every_form():
    for key in (b"%d" % i for i in range(300)):
        iso, day_first, month_first = (pseudonyms.pseudonymise(t, key)[0] for t in ("2021-03-25", "25.03.2021", "03/25/2021"))
        year, month, day = iso.split("-")
        assert (day_first, month_first) == (f"{day}.{month}.{year}", f"{month}/{day}/{year}")


def test_long_email_names_and_long_runs_of_letters():
    address = "a" * 63 + "7@mail.example.org"
    made, found = pseudonyms.pseudonymise(f"to {address}!", b"key")
    assert len(made) == len(address) + 4 and "a" * 20 not in made and made.endswith("@mail.example.org!")
    assert pseudonyms.restore(made, found, b"key") == f"to {address}!"
    started = time.monotonic()
    text = "x" * 1_000_000
    assert pseudonyms.pseudonymise(text + " 1", b"key") == (text + " 1", [])
    assert time.monotonic() - started < 10


def test_permutation_is_one_to_one():
    assert sorted(pseudonyms.permute(i, 1000, b"k") for i in range(1000)) == list(range(1000))


def test_pseudonyms_link_documents(spark):
    docs = spark.createDataFrame(rows([PERSONAL, "again 4111 1111 1111 1111", None, ""]), SCHEMA)
    out = {r["doc_id"]: r for r in pseudonyms.pseudonymise_documents(docs, b"key").collect()}
    assert out[1]["text"][6:] in out[0]["text"] and out[1]["found"]["card"] == 1
    assert out[2]["text"] is None and out[3]["text"] == "" and out[2]["found"]["email"] == 0


# Fingerprints

def test_fingerprints_estimate_generalised_jaccard():
    a, b = "x x x y z " + " ".join(map(str, range(40))), "x y y q " + " ".join(map(str, range(20, 60)))
    weights = [{w: 1 + np.log(n) for w, n in Counter(t.split()).items()} for t in (a, b)]
    words = set(weights[0]) | set(weights[1])
    true = (sum(min(w.get(k, 0) for w in weights) for k in words)
            / sum(max(w.get(k, 0) for w in weights) for k in words))
    s = fingerprints.signatures([a, b, a, None, ""], 4096)
    assert abs((s[0] == s[1]).mean() - true) < 0.03
    assert (s[0] == s[2]).all() and (s[3] == s[4]).all()


@pytest.mark.parametrize("ranges", [1, 7])
def test_every_document_meets_the_next(spark, odd, ranges):
    out = {r["doc_id"]: r for r in fingerprints.with_next(odd, ["text"], ranges).collect()}
    assert len(out) == len(ODD)
    assert all(out[i]["text"] == t and out[i]["next_text"] == ODD[(i + 1) % len(ODD)] for i, t in enumerate(ODD))


# Toxicity and the chain field. The insults are made up for the test.

def test_marginals_and_best_path_match_enumeration():
    random = np.random.default_rng(0)
    field = ChainField(random.normal(size=(20, 3)), random.normal(size=(3, 3)))
    features = random.integers(0, 20, (9, 2)).astype(np.int32)
    start, length = np.array([0, 4, 5]), np.array([4, 1, 4])
    scores, best = field.marginals(features, start, length), field.best(features, start, length)
    for s, n in zip(start, length, strict=True):
        paths = np.array(np.meshgrid(*[range(3)] * n, indexing="ij")).reshape(n, -1).T
        emit = field.scores(features)[s:s + n]
        weight = np.array([sum(emit[i, y] for i, y in enumerate(p))
                           + sum(field.move[a, b] for a, b in zip(p, p[1:], strict=False)) for p in paths])
        chance = np.exp(weight) / np.exp(weight).sum()
        for i in range(n):
            assert np.allclose(scores[s + i], np.bincount(paths[:, i], chance, 3))
        assert (best[s:s + n] == paths[weight.argmax()]).all()


def test_long_chains_score_as_if_walked_whole(monkeypatch):
    random = np.random.default_rng(3)
    field = ChainField(random.normal(size=(40, 3)) * 2, random.normal(size=(3, 3)) * 2)
    features = random.integers(0, 40, (3000, 2))
    breaks = np.zeros(3000, bool)
    breaks[[5, 133, 262, 2900]] = True
    results = []
    for block in (128, 9, 5000):
        monkeypatch.setattr(chain, "BLOCK", block)
        moves = np.zeros((3, 3))
        results.append((field.marginals(features, *chains(breaks), moves), moves, field.best(features, *chains(breaks))))
    for part, whole in zip((*results[0], *results[1]), results[2] * 2, strict=True):
        assert np.allclose(part, whole)


def test_chains_are_fitted():
    start, length = chains(np.zeros(300, bool))
    assert start.tolist() == [0] and length.tolist() == [300]
    label = np.arange(300) % 2
    field = fit(label[:, None].astype(np.int32), label, start, length, 2, 2)
    assert (field.best(label[:, None].astype(np.int32), start, length) == label).all()


def test_toxic_documents_are_told_apart(spark, empty):
    texts = [f"{PROSE[i % 60]} n{i}. " + ("you dreadful gribbler! " if i % 3 == 0 else "fine day. ") + PROSE[i * 7 % 60]
             for i in range(240)]
    docs = spark.createDataFrame(rows(texts + [None, "", "GRIBBLER"]), SCHEMA)
    labels = docs.where("doc_id < 180").selectExpr("doc_id", "int(doc_id % 3 = 0) as label")
    model = toxicity.fit_toxicity(docs, labels)
    out = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((out[i]["toxicity"] >= 0.5) == (i % 3 == 0) for i in range(240))
    span = out[183]["toxic_spans"][-1]
    assert "gribbler" in texts[183][span["start"]:span["end"]] or "dreadful" in texts[183][span["start"]:span["end"]]
    assert out[240]["toxicity"] == out[241]["toxicity"] < 0.5 and out[240]["toxic_spans"] == []
    nothing = toxicity.fit_toxicity(empty, labels.limit(0))
    assert toxicity.score_toxicity(docs, nothing).where("toxicity <> 0.5").count() == 0
    assert toxicity.score_toxicity(empty, model).count() == 0


# Mixing

def test_fair_targets_are_shared_until_none_is_above(spark):
    sources = spark.createDataFrame([("a", 3.0, 10), ("b", 1.0, 1000), ("c", 2.0, 100), (None, 3.0, 0)],
                                    "source string, weight double, source_size long")
    found = {r["source"]: r["target"] for r in fair_targets(sources, 1.5, 2).collect()}
    assert found == {"a": 20.0, "b": 1665 - 220.0, "c": 200.0, None: 0.0}


def test_mix_meets_its_targets(spark, odd, empty):
    many = [t for t in PROSE * 20]
    docs = spark.createDataFrame(rows(many + ODD[:6]), SCHEMA)
    weights = docs.select("source").distinct().withColumn("weight", F.coalesce(F.length("source"), F.lit(1)) * 1.0)
    out = mix_sources(docs, weights).collect()
    assert len(out) == len(many) + 6 and {r["copies"] for r in out} <= {0, 1, 2}
    taken, target = defaultdict(int), {}
    for r in out:
        assert r["size"] == len(WORD.findall((many + ODD[:6])[r["doc_id"]] or ""))
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs.repartition(3), weights).collect()))
    assert mix_sources(empty, weights).count() == 0


def test_word_count(odd):
    found = dict(odd.select("doc_id", word_count(F.col("text"))).collect())
    assert found == {i: len(WORD.findall(t or "")) for i, t in enumerate(ODD)}


# Packing

def test_plan_places_every_piece_once():
    random = np.random.default_rng(4)
    for capacity in (7, 30, 200):
        lengths = np.bincount(random.integers(1, capacity + 1, 500), minlength=capacity + 1)
        bins = plan(lengths, capacity)
        assert all(b.gap >= 0 and sum(3 * n > capacity for n, _ in b.pieces) <= 2 for b in bins)
        ranks = defaultdict(list)
        for b in bins:
            for length, rank in b.pieces:
                ranks[length] += range(rank, rank + b.count)
        assert all(sorted(ranks[n]) == list(range(c)) for n, c in enumerate(lengths) if c)
        assert set(places(bins, capacity)) == set(ranks)


def test_packed_ids_are_the_documents(spark, odd, empty):
    from tokenizers import Tokenizer
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = pack_documents(odd, capacity=256).collect()
    ids, used = defaultdict(list), defaultdict(list)
    for r in sorted(out, key=lambda r: (r["doc_id"], r["piece"])):
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(own) == r["length"] and r["start"] == len(ids[r["doc_id"]])
        assert r["checksum"] == zlib.crc32(r["ids"]) and (r["piece"] == 0 or r["length"] == 256)
        ids[r["doc_id"]] += own
        used[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(ODD):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in used.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(used) <= 1.02 * sum(map(len, ids.values())) / 256 + 1
    assert pack_documents(empty).count() == 0


def test_added_tokens_have_their_own_id():
    from tokenizers import Tokenizer
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mark = "<|endoftext|>"
    texts = [mark, f"one {mark} two", f"a{mark}{mark}b  c \n{mark}  ", "<|endof text|>", "plain text", f"é {mark}\n\n x"]
    found = [ids.tolist() for ids in Encoder.cached(os.environ["TOKENIZER_DIR"]).encode(texts)]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts] and found[0] == [50256]


# Secrets. All credentials are made up for the test.

def test_secret_patterns():
    text = "é Password: 'abc123=' token=ab AKIA" + "A1" * 9 + " " + "0f" * 12 + " api_key=" + "ab" * 13
    found = [(k, text[a:b]) for k, a, b in secrets.pattern_spans(text)]
    assert found == [("assign", "Password: 'abc123="), ("access", "AKIA" + "A1" * 9), ("hex", "0f" * 12),
                     ("assign", "api_key=" + "ab" * 13), ("hex", "ab" * 13)]


def test_field_adds_secrets_that_no_pattern_names(spark, empty):
    code = ["".join(f"{(i * 7919 + k * 104729) % 16:x}" for k in range(30)) for i in range(150)]
    texts = [f"{PROSE[i % 60]} password={code[i]} {PROSE[i * 3 % 60]}" for i in range(120)]
    texts += [f"{PROSE[i % 60]} passwort={code[i]} end" for i in range(120, 150)] + [None, "", *PROSE]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    field = secrets.fit_secrets(docs)
    out = {r["doc_id"]: r for r in secrets.find_secrets(docs, field).withColumn(
        "clean", secrets.redact(F.col("text"), F.col("secrets"))).collect()}
    assert all(code[i] not in out[i]["clean"] for i in range(150))
    assert out[150]["secrets"] == [] and out[150]["clean"] is None
    assert all(out[i]["clean"] == texts[i] for i in range(151, len(texts)))
    assert secrets.find_secrets(empty, secrets.fit_secrets(empty)).count() == 0


def test_secrets_without_a_pattern_are_found_in_documents_without_any(spark):
    """The field learns from made secrets where the documents hold none. All credentials are made up."""
    random = np.random.default_rng(4)
    plain = [f"{PROSE[i % 60]} seen 2021-03-{i % 28 + 1:02} by a{i}@example.org, call 555-0{i:03} {PROSE[i * 7 % 60]}"
             for i in range(400)]
    field = secrets.fit_secrets(spark.createDataFrame(rows(plain), SCHEMA))
    assert sum(bool(s) for s in secrets.tagged_spans(plain, field)) <= 4
    codes = ["".join(random.choice(list("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"), 16 + i % 30)) for i in range(200)]
    forms = ("Authorization: Bearer {}", 'passwort = "{}"', "auth={}", "log in with {} today")
    lines = [f"{PROSE[i % 60]} {forms[i % 4].format(c)} {PROSE[i * 3 % 60]}" for i, c in enumerate(codes)]
    found = secrets.tagged_spans(lines, field)
    assert sum(any(c in t[a:b] for _, a, b in s) for t, c, s in zip(lines, codes, found, strict=True)) >= 180


# Sharding

def test_cuts_are_minimax():
    random = np.random.default_rng(6)
    for _ in range(50):
        sizes = random.integers(1, 30, random.integers(1, 9))
        shard = cut_positions(sizes, 3)
        best = min(max(sizes[:a].sum(), sizes[a:b].sum(), sizes[b:].sum())
                   for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1))
        assert (np.diff(shard) >= 0).all() and np.bincount(shard, sizes).max() == best


def test_shards_keep_equal_texts_together(odd, empty):
    clashing = odd.withColumns({"_hash": F.lit("kept"), "slice": F.lit("too")})
    out = shard_documents(clashing, 4).collect()
    assert all((r["_hash"], r["slice"]) == ("kept", "too") for r in out)
    by_text, slots = defaultdict(set), defaultdict(list)
    for r in out:
        text = ODD[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 1
        by_text[text].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(out) == len(ODD) and all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty).count() == 0


# Quality

def slow_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_text_statistics(spark):
    texts = [*ODD, "a b c d e f g h " * 3, "q\nq\n \n \nq", "##|<a>", " ".join("abcdefghijabcdefghi")]
    out = quality_rules.text_statistics(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    for r in out:
        assert slow_statistics(texts[r["doc_id"]]) == (
            r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])


def labelled_quality(spark):
    texts = [PROSE[i % 60] + f" n{i}" if i % 4 else " ".join(w + "$$$" for w in PROSE[i % 60].split())
             for i in range(400)]
    docs = spark.createDataFrame(rows(texts + [None, ""]), SCHEMA)
    return docs, docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 4 > 0) as label")


def test_rules_find_junk(spark, empty):
    docs, labels = labelled_quality(spark)
    rules = quality_rules.fit_rules(docs, labels)
    out = dict(quality_rules.text_statistics(docs).select("doc_id", quality_rules.is_junk(rules)).collect())
    assert rules and out == {**{i: i % 4 == 0 for i in range(400)}, 400: True, 401: True}
    assert quality_rules.fit_rules(empty, labels) == []


def test_quality_model_on_held_out_rows(spark, empty):
    docs, labels = labelled_quality(spark)
    model = quality_model.fit_quality(docs, labels)
    out = {r["doc_id"]: r["quality"] for r in quality_model.score_quality(docs, model).collect()}
    assert np.mean([(out[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]) >= 0.97
    assert 0 <= out[400] == out[401] <= 1
    nothing = quality_model.fit_quality(empty, labels)
    assert nothing.score(["a", None]).tolist() == [0.5, 0.5]


def test_quality_tells_words_of_one_ending_apart(spark):
    random = np.random.default_rng(8)
    texts = [" ".join(f"{'ab'[i % 2]}{k}ood" for k in random.integers(0, 60, 30)) for i in range(400)]
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    model = quality_model.fit_quality(docs, docs.where("doc_id < 300").selectExpr("doc_id", "int(doc_id % 2) as label"))
    assert np.mean((model.score(texts[300:]) >= 0.5) == np.arange(300, 400) % 2) >= 0.97


def test_word_vectors_come_from_all_documents(spark):
    docs = spark.createDataFrame(rows(["one two", "two three", "one two", None, "alone"]), SCHEMA).repartition(3)
    vocabulary = quality_model.frequent_words(docs, 2)
    assert vocabulary.tolist() == sorted(Words([b"one two"], PLAIN).key.tolist())
    index = quality_model.index_vectors(2 + quality_model.ENDINGS).astype(float)
    one, two, three = quality_model._forms(Words([b"one two three"], quality_model.SPACED), vocabulary)
    expected = 2 * index[one] + index[three]
    found = quality_model.word_vectors(docs, vocabulary)[two]
    assert np.allclose(found, expected / np.linalg.norm(expected)) and three >= 2


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    vocabulary = np.sort(Words([b"one two three"], quality_model.SPACED).key)
    vectors = np.random.default_rng(2).normal(size=(3 + quality_model.ENDINGS, quality_model.SIZE))
    alone = quality_model._pooled([b"one"], vocabulary, vectors)[0]
    for other in (b"one", b"two", b"three", b"three two"):
        assert np.allclose(quality_model._pooled([b"one", other], vocabulary, vectors)[0], alone)


def test_words_are_found_and_hashed():
    words = Words(["Ab ab!cd".encode(), b"", "é cd".encode()], PLAIN)
    assert words.text.tolist() == [0, 0, 0, 2, 2]
    assert words.key[0] == words.key[1] and words.key[2] == words.key[4]
    assert words.char_offsets(2, words.start[3:]).tolist() == [0, 2]
