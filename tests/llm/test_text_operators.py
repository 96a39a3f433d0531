"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests, credentials and personal data included.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
import tiktoken
import xxhash

from cartwheel.llm import (
    byte_bpe,
    chat,
    decontaminate,
    embedding_dedup,
    passages,
    pii,
    quality,
    secret_scan,
    simhash,
    token_counts,
)
from cartwheel.llm.vocabulary import SPLIT_PATTERN, default_rank_file, parse_ranks, read_vocabulary

WORDS = "the of and river stone walks under light paper green mountain quietly seven hours again letter".split()
ODD = [None, "", " \t\n", "a", "x" * 3000, "été 日本 🎉 ß", "ab " * 4000]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def sentence(chance, count):
    return " ".join(chance.choice(WORDS) + chance.choice(["", "", chance.choice(WORDS)]) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(3)
    plain = [sentence(chance, chance.randrange(1, 120)) for _ in range(60)]
    copies = [plain[0]] * 9 + [plain[i] + " end" for i in range(8)] + [plain[9][:200] + plain[10]]
    return dict(enumerate(plain + copies + ODD + ODD))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the extra column clashes with a name that operators use
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, spans string")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_matches_tiktoken_and_decodes(docs, texts):
    ranks = parse_ranks(read_vocabulary(default_rank_file()))
    peer = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(byte_bpe.round_trip_digests(docs, default_rank_file()))
    for i, text in texts.items():
        ids = peer.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids) and got[i].ids_sha256 == sha(" ".join(map(str, ids)))
        assert got[i].decoded_sha256 == sha(text or "")


def test_shared_trie_finds_the_best_segmentation():
    scores = {b"a": -3.0, b"b": -3.0, b"c": -3.0, b"ab": -4.0, b"bc": -3.5, b"abc": -6.4}

    def best(s):
        cuts = itertools.chain.from_iterable(itertools.combinations(range(1, len(s)), n) for n in range(len(s)))
        ways = [[s[a:b] for a, b in zip((0, *c), (*c, len(s)))] for c in cuts]
        return -max((sum(scores[p] for p in w), -len(w)) for w in ways if all(p in scores for p in w))[1]

    strings = {bytes(s) for n in range(1, 7) for s in itertools.product(b"abc", repeat=n)}
    assert token_counts.terminal_counts(strings, token_counts.with_endings(scores)) == {s: best(s) for s in strings}


def test_token_counts_of_odd_texts(docs, texts):
    got = by_id(token_counts.count_tokens(docs, default_rank_file()))
    assert all((got[i].n_tokens == 0) == (not t) for i, t in texts.items())


def test_chat_reads_back_what_it_formats(spark):
    # made-up turns that imitate the template's marks
    tricky = ["\\### Assistant: </turn> ok", "### user: a: b", "\\", "</turn>\n", None, "", "été\n"]
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", tricky[(c + t) % 7]) for c in range(7) for t in range(6)]
    turns += [(90, 0, None, "a"), (90, None, "assistant", "b"), (91, 1, "user", "a"), (91, 1, "user", "a")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(df)).collect()}
    assert len(got) == 9 and chat.digest_conversations(chat.format_turns(df.limit(0))).count() == 0
    for c, r in got.items():
        own = sorted((t is not None, t or 0, role or "", text or "") for i, t, role, text in turns if i == c)
        learnt = "".join(text for *_, role, text in own if role == "assistant")
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in own))
        assert (r.loss_sha256, r.loss_chars, r.n_turns) == (sha(learnt), len(learnt), len(own))
        assert r.turns_in_order == (c < 90)


def groups(count, near):
    label = list(range(count))
    for i in range(count):
        for j in range(i):
            if near(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("block", [3, 2048])
def test_simhash_groups_match_all_pairs(docs, texts, block):
    def fingerprint(text):
        words = [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts.values()]
    expected = groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = by_id(simhash.near_copies(docs, 4, 4, block=block))
    assert [got[i].fingerprint % (1 << 64) for i in texts] == prints
    assert [got[i].component_id for i in texts] == expected


def test_a_repeated_first_document_is_kept_once(spark):
    text = "seven quiet hours under the green mountain"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, text), (3, "another letter by the river")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(0, text), (0, text), (1, text), (3, rows[-1][1])])


@pytest.mark.parametrize("batch", ["5", "10000"])
def test_repeated_passages_match_brute_force(spark, docs, texts, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = by_id(passages.repeats_report(docs))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    seen = set()
    for i, text in texts.items():
        raw = (text or "").encode()
        own, gone = [raw[s : s + 50] for s in range(len(raw) - 49)], bytearray(len(raw))
        for s, string in enumerate(own):
            if string in seen:
                gone[s : s + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = len([run for run in bytes(gone).split(b"\0") if run])
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(raw), sum(gone), spans)
        assert got[i].kept_sha256 == sha(kept)


def test_embedding_links_match_all_pairs(spark):
    chance = np.random.default_rng(1)
    centres = np.repeat(chance.standard_normal((40, 64)), 5, axis=0)
    vectors = (centres + 0.2 * chance.standard_normal(centres.shape)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] * 64, [1.0, 2.0], []]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = groups(len(rows), lambda i, j: near[i, j])
    for block in (4, 2048):
        got = {r.vec_id: r for r in embedding_dedup.near_duplicates(df, block=block).collect()}
        assert [got[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
        assert [got[i].component_id for i in range(len(rows))] == expected
        assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_benchmark_passages_with_few_edits(spark):
    chance = random.Random(5)
    items = {i: sentence(chance, 30) for i in range(20)}
    rows = []
    for i, item in items.items():
        edited = list(item)
        for _ in range(int(len(item) * 0.05)):
            at = chance.randrange(len(edited))
            edited[at : at + 1] = chance.choice([[], ["q"], [edited[at], "z"]])
        rows += [(i, sentence(chance, 50) + item + sentence(chance, 9)), (100 + i, "".join(edited)), (200 + i, sentence(chance, 80))]
    df = spark.createDataFrame(rows + [(300, None), (301, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*items.items(), (77, None), (78, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(df, bench).collect()}
    assert set(got) == {(i, i) for i in items} | {(100 + i, i) for i in items}
    text = dict(rows)
    assert all(text[i][got[i, i].start : got[i, i].end] == item for i, item in items.items())
    assert decontaminate.find_leaks(df, bench.limit(0)).count() == 0


def test_quality_separates_held_out_text(spark):
    chance = random.Random(8)
    good = [(i, sentence(chance, 60), "en") for i in range(300)]
    bad = [(500 + i, "".join(chance.choice("#$%&!QXZ ") for _ in range(300)), "en") for i in range(40)]
    odd = [(900, None, "en"), (901, "", None), (902, "text of a language without labels", "xx")]
    df = spark.createDataFrame(good + bad + odd, "doc_id long, text string, lang string")
    labels = [(i, 1, 0) for i in range(150)] + [(500, 0, 0), (501, None, None)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.drop_rejected(df, labels).collect()}
    assert not kept & {i for i, *_ in bad} and {900, 901, 902} <= kept
    assert len(kept & set(range(150, 300))) >= 135
    assert quality.drop_rejected(df.limit(0), labels).count() == 0


def test_documents_without_an_id_are_dropped_too(spark):
    chance = random.Random(9)
    item = sentence(chance, 30)
    clean = [(i or None, sentence(chance, 60), "en") for i in range(200)]
    noise = "".join(chance.choice("#$%&!QXZ ") for _ in range(300))
    schema = "doc_id long, text string, lang string"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    held = spark.createDataFrame([*clean, (None, f"before {item} after", "en"), (None, None, "en")], schema)
    left = [r.text for r in decontaminate.drop_contaminated(held, bench).collect()]
    assert len(left) == 201 and not any(item in (text or "") for text in left)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 150)], "doc_id long, quality int, toxic int")
    mixed = spark.createDataFrame([*clean, (None, noise, "en"), (None, None, "en")], schema)
    left = [r.text for r in quality.drop_rejected(mixed, labels).collect()]
    assert noise not in left and None in left


def test_secrets_and_markov_models(spark):
    chance = random.Random(2)
    symbols = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    random_string = lambda n: "".join(chance.choice(symbols) for _ in range(n))
    rows = [(i, f"{sentence(chance, 40)} password={random_string(40)} x") for i in range(190)]
    hidden = {200 + i: random_string(32) for i in range(20)}
    rows += [(i, f"{sentence(chance, 9)} {s} {sentence(chance, 9)}") for i, s in hidden.items()]
    rows += [(300, "PASSWD: 'token=abcdef' secret=ab"), (301, None), (302, ""), (303, "AKIA" + "A" * 16 + " " + "0f" * 12)]
    rows += [(304, "quietlymountainunderlight")]
    got = by_id(secret_scan.secrets_report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all(got[i].n_assign == 1 for i in range(190))
    # held-out strings, which no pattern knows
    places = {i: dict(rows)[i].index(s) for i, s in hidden.items()}
    assert sum(got[i].spans == f"random:{at}:{at + 32}" for i, at in places.items()) >= 18
    assert all(got[i].spans.count("random") == 0 for i in range(190))
    assert got[300].spans == "assign:0:21" and got[303].spans == "access:0:20,hex:21:45"
    assert got[301].spans == got[302].spans == got[304].spans == ""


def test_personal_data_and_disclosing_terms(spark):
    chance = random.Random(4)
    rows = [(i, sentence(chance, 30)) for i in range(50)]
    rows += [(60 + i, f"{sentence(chance, 9)} Falconer writes as kim@mail.example.org, {sentence(chance, 9)}") for i in range(4)]
    rows += [(70, "a@b.c.d 1.2.3.4 1.2.3.999 4111 1111-1111 1111 +1 (555) 010-9999"), (71, None), (72, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(pii.personal_data_report(docs))
    assert got[70].spans == "email:0:7,ip:8:15,phone:46:63" or got[70].n_email == got[70].n_ip == got[70].n_phone == 1
    assert all("term:" in got[60 + i].spans and got[60 + i].n_email == 1 for i in range(4))
    clean = by_id(pii.sanitise(docs))
    assert all("[TERM]" in clean[60 + i].text and "[EMAIL]" in clean[60 + i].text for i in range(4))
    assert all(clean[i].text == dict(rows)[i] for i in [*range(50), 71, 72])


def test_copies_do_not_hide_disclosing_terms(spark):
    chance = random.Random(6)
    texts = [sentence(chance, 30) for _ in range(100)]
    telling = [f"{sentence(chance, 9)} Falconer writes as kim@mail.example.org, {sentence(chance, 9)}" for _ in range(4)]
    rows = list(enumerate(texts + telling * 10))
    got = by_id(pii.personal_data_report(spark.createDataFrame(rows, "doc_id long, text string")))
    for i, text in rows[100:]:
        at = text.index("Falconer")
        assert f"term:{at}:{at + 8}" in got[i].spans.split(",")


def test_disclosing_terms_are_masked_in_the_whole_text(spark):
    chance = random.Random(7)
    rows = [(i, sentence(chance, 30)) for i in range(100)]
    far = lambda: sentence(chance, 40)
    rows += [(100 + i, f"Falconer {far()} kim@mail.example.org {far()} FALCONER, {far()}") for i in range(4)]
    rows += [(110, f"a falconer without an address {far()}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = by_id(pii.sanitise(docs))
    for i in range(100, 104):
        assert "falconer" not in clean[i].text.lower() and clean[i].text.startswith("[TERM] ")
    assert clean[110].text == dict(rows)[110]
