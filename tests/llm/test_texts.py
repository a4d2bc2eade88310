"""Operators on texts, against brute-force versions, round trips and held-out accuracy."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from rillflow.llm import (byte_bpe, chat_format, decontamination, jaccard_join, language_id, quality, secret_scan,
                          sharding, toxicity)
from rillflow.llm.text_arrays import text_bytes

DOCS = "doc_id long, text string"
#: Made-up texts: null, empty, blank, one word, other scripts, long and repeated ones.
ODD_TEXTS = [None, "", " \n\t", "one", "日本語 テキスト", "a" * 5000, "it's we'll 12 ²", "same text here", "same text here"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS)


def prose(rng, size, words=400):
    return " ".join(f"w{rng.integers(words)}" for _ in range(size))


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def test_jaccard_join_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = list(ODD_TEXTS)
    for size in (6, 20, 60):
        base = prose(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 5):
            own = base.copy()
            for at in rng.integers(size, size=edits):
                own[at] = f"edit{rng.integers(1000)}"
            texts.append(" ".join(own).upper() if edits == 1 else " ".join(own))
    found = jaccard_join.similar_documents(frame(spark, texts)).collect()
    assert sorted(map(tuple, found)) == brute_components(texts)


def test_one_document_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, None, "z")],
                                 "doc_id long, text string, component_id string")
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.component_id for r in kept.collect()) == ["y", "z"]


def test_tokens_equal_the_public_tokenizer_and_decode_to_the_text(spark):
    import base64
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(2)
    texts = ODD_TEXTS + ["".join(rng.choice(list("ab'stllre  \n\té漢1²_-"), 40)) for _ in range(200)]
    encoded = byte_bpe.encode_documents(frame(spark, texts), path)
    rows = byte_bpe.decode_documents(encoded, path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == public.encode_ordinary(texts[row.doc_id] or "")
        assert bytes(row.decoded).decode() == (texts[row.doc_id] or "")


def test_language_filters_tell_languages_apart(spark):
    rng = np.random.default_rng(1)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["zu", "re", "ty"]}
    made = [("".join(rng.choice(parts[lang], 3)), lang) for lang in parts for _ in range(300)]
    filters = language_id.fit_filters(*map(list, zip(*made)))
    docs = frame(spark, ["kalomi milo", "ZUTYRE rety", "123 !", None, ""]).selectExpr("*", "'old' as score")
    found = {r.doc_id: r for r in language_id.identify_languages(docs, filters).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_rare_and_many_languages_are_learned(spark):
    """The languages are made up: each has its own syllables, and all but the first have three texts."""
    rng = np.random.default_rng(8)
    syllables = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 3)) for _ in range(80 * 6)]

    def text(language):
        return " ".join("".join(rng.choice(syllables[6 * language:6 * language + 6], 2)) for _ in range(60))

    languages = [0] * 3000 + [i for i in range(1, 80) for _ in range(3)]
    docs = spark.createDataFrame([(i, text(n), f"l{n}") for i, n in enumerate(languages)], f"{DOCS}, lang string")
    filters = language_id.learn_languages(docs, 100)
    assert len(filters.languages) == 80
    found = language_id.identify_languages(frame(spark, [text(n) for n in range(80)]), filters).collect()
    assert [r.lang_pred for r in sorted(found)] == [f"l{n}" for n in range(80)]


def test_decontamination_tolerates_replaced_words_and_leaves_others(spark):
    rng = np.random.default_rng(3)
    passage = [f"item{i}" for i in range(30)]
    edited = ["changed" if i % 9 == 4 else w for i, w in enumerate(passage)]
    texts = [f"{prose(rng, 50)} {' '.join(edited)} {prose(rng, 9)}", prose(rng, 90), None, "", " ".join(passage[:8])]
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(0, 7)]
    assert 45 <= found[0].start_word <= 55 and found[0].same_words >= 20
    none = decontamination.find_leaks(frame(spark, texts), benchmark.limit(0))
    assert none.where("size(leaks) > 0").count() == 0


def test_decontamination_finds_short_passages_and_scripts_without_spaces(spark):
    passages = ["capital of Peru", "yes", "seven words are in this short question", "日本で一番高い山は何ですか", "เมืองหลวงของไทย"]
    texts = [f"so {passages[0].upper()}? then", passages[2] + " x", f"前置き{passages[3].replace('一', '二')}。後", f"ก{passages[4]}ข",
             "capital of Chile", "yesterday"]
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark).selectExpr("doc_id", "inline(leaks)").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 2), (2, 3), (3, 4)]


@pytest.mark.parametrize("size", [*range(1, 14), 20])
def test_decontamination_finds_every_allowed_replacement(size):
    words = [f"item{i}" for i in range(size)]
    passages, span = decontamination.Passages([7], [" ".join(words)]), min(size, decontamination.OVERLAP_WORDS)
    allowed = int(span * (1 - decontamination.MIN_SAME) + 1e-9)
    texts = [" ".join("changed" if i in places else w for i, w in enumerate(words[:span]))
             for places in itertools.combinations(range(span), allowed)]
    found = decontamination.passage_words(*text_bytes(pa.array(texts)))
    assert {leak[0] for leak in passages.leaks(found.hash, found.text)} == set(range(len(texts)))


def test_quality_ranks_held_out_texts():
    rng = np.random.default_rng(4)
    good, bad = [prose(rng, 60) for _ in range(120)], ["$$ ".join(prose(rng, 60).split()) for _ in range(120)]
    model = quality.fit_quality(good[:100] + bad[:100], [1] * 100 + [0] * 100)
    data = text_bytes(pa.array([*good[100:], *bad[100:], "", None]))
    scores = [model.score(f) for f in quality.text_features(*data)]
    assert min(scores[:20]) > 0.5 > max(scores[20:40]) and len(scores) == 42


def test_toxicity_finds_held_out_texts_wherever_the_words_stand():
    """The "toxic" words are made up for the test."""
    rng = np.random.default_rng(6)
    harmless = [prose(rng, 80) for _ in range(250)]
    toxic = [f"{prose(rng, 60)} {rng.choice(['vilewort', 'nastling'])} {prose(rng, int(rng.integers(40)))}" for _ in range(250)]
    network = toxicity.fit_toxicity(harmless[:200] + toxic[:200], [0] * 200 + [1] * 200)
    scores = network.scores(*text_bytes(pa.array([*harmless[200:], *toxic[200:], "", None])))
    right = (scores[:50] < 0.5).sum() + (scores[50:100] >= 0.5).sum()
    assert right >= 90 and ((scores >= 0) & (scores <= 1)).all()


def test_toxicity_reads_every_character():
    texts = ["Counterrevolutionaries met", "これは日本語の長い文章です。空白はありません", "ประโยคภาษาไทย", "строительство😀😀é" * 2, "ab 𠀀𠀁"]
    for text in texts:
        windows = toxicity.Windows(*text_bytes(pa.array([text])))
        letters = windows.letters[windows.words[0][windows.words[0] > 0]] % 256
        assert len(windows.words) == 1 and bytes(letters[letters > 0].tolist()).decode() == re.sub(
            "[A-Z]", lambda m: m[0].lower(), text).replace(" ", "")


def test_secret_spans_follow_the_patterns():
    """All credentials here are made up."""
    text = 'é Token: "abc12345" AKIA' + "A1" * 8 + " " + "0f" * 12 + " password=short"
    spans = [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in secret_scan.pattern_spans(text)]
    assert spans == [("assign", 'Token: "abc12345'), ("access", "AKIA" + "A1" * 8), ("hex", "0f" * 12)]
    assert secret_scan.pattern_spans("secret=abc token=abcde") == []


def test_secrets_are_found_and_masked_with_all_columns_kept(spark):
    """All credentials here are made up."""
    docs = frame(spark, ['x token = "abcdef123456" y', None, "", "plain"]).selectExpr("*", "1 as kind")
    rows = secret_scan.mask_secrets(docs, secret_scan.learn_secrets(docs)).collect()
    masked = {r.doc_id: r.text for r in rows}
    assert all(r.kind == 1 for r in rows) and masked == {0: 'x [SECRET]" y', 1: None, 2: "", 3: "plain"}


def test_rare_credentials_are_learned_beside_a_long_block(spark, monkeypatch):
    """All credentials, ids and the encoded block are made up."""
    monkeypatch.setattr(secret_scan, "TRAINING_WINDOWS", 400)
    rng = np.random.default_rng(9)

    def made(size, letters="ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
        return "".join(rng.choice(list(letters), size))

    texts = [made(500_000)] + [f"row id-{made(20, '0123456789')} of the list" for _ in range(600)]
    texts += [f"set token: xq.{made(8)}.xq.{made(8)}.xq now" for _ in range(40)]
    network = secret_scan.learn_secrets(frame(spark, texts))
    new = [f"use xq.{made(8)}.xq.{made(8)}.xq now" for _ in range(20)] + [f"row id-{made(20, '0123456789')}" for _ in range(20)]
    found = [len(r.findings) for r in sorted(secret_scan.find_secrets(frame(spark, new), network).collect())]
    assert sum(found[:20]) >= 15 and sum(found[20:]) <= 2


def test_secrets_are_learned_from_every_window(spark, monkeypatch):
    """The encoded block, ids and credentials are made up."""
    monkeypatch.setattr(secret_scan, "TRAINING_WINDOWS", 50)
    block = "".join(np.random.default_rng(3).choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"), 48 * 60))
    texts = [block] + [f"row id-{i:020} of the list" for i in range(200)] + [f"token: xq.{i:016}.xq" for i in range(10)]
    found = secret_scan.labelled_windows(frame(spark, texts))
    windows = {(bytes(r.codes), r.credential) for r in found.collect()}
    assert sorted(credential for _, credential in windows) == [False] * 260 + [True] * 10
    parts = secret_scan.training_parts(found).toPandas()
    assert {(bytes(c), k) for c, k in zip(parts["codes"], parts["credential"])} == windows
    assert parts["part"].nunique() == 6 and (parts.groupby("part")["credential"].sum() == 10).all()


def test_secret_threshold_keeps_the_recall_over_all_credentials(spark):
    """The credentials are made up."""
    texts = [f"token: xq.{i * 7919:016}.xq" for i in range(300)]
    credentials = secret_scan.labelled_windows(frame(spark, texts))
    network = secret_scan.CharacterNetwork()
    network.parameters[-1][:] = 2
    codes = secret_scan.window_matrix(pa.array([bytes(r.codes) for r in credentials.collect()]))
    scores = np.sort(network.scores(secret_scan.without_context(codes)))
    threshold = secret_scan.recall_threshold(credentials, network)
    assert len(scores) == 300 and 0.5 < threshold <= scores[6] < threshold + 2 / secret_scan.SCORE_LEVELS


def test_packing_is_tight_and_keeps_equal_texts_together(spark):
    assert sharding.pack([5, 5, 4, 3, 3], 10) == [0, 0, 1, 1, 1]
    rng = np.random.default_rng(7)
    texts = ODD_TEXTS + [prose(rng, int(rng.integers(1, 60))) for _ in range(400)] * 2
    rows = sharding.shard_documents(frame(spark, texts), 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == len(texts) and len(sizes) == 4 and sizes.max() < 1.05 * sizes.mean()
    assert rows.groupby(rows.doc_id.map(lambda i: texts[i] or ""))["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert sharding.shard_documents(frame(spark, texts).limit(0), 4).count() == 0


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "\\", "a\\<s>\\\\</s>", "line\nbreak", ""])
def test_chats_are_folded_and_read_back(spark, text):
    """Made-up chat turns: a regenerated answer, an edit, a repeated event and a null text."""
    log = [(1, 0, "a", "delta", "user", "dra"), (1, 1, "a", "edit", "user", text), (1, 1, "a", "edit", "user", text),
           (1, 2, "b", "delta", "assistant", "wrong"), (1, 3, "b", "regenerate", None, None),
           (1, 4, "b", "delta", "assistant", text), (1, 5, "b", "delta", "assistant", None), (1, 6, "b", "seen", None, "x")]
    events = spark.createDataFrame(log, "conv_id long, seq long, message_id string, kind string, role string, text string")
    turns = chat_format.format_chats(events).orderBy("position").collect()
    assert [chat_format.read_turn(t.rendered) for t in turns] == [("user", text), ("assistant", text)]
    assert chat_format.unescape(turns[1].rendered[turns[1].loss_start:turns[1].loss_end]) == text
    assert turns[0].loss_start == turns[0].loss_end == 0
    own = [t.rendered.removeprefix("<s>").removesuffix("</s>") for t in turns]
    assert not [s for s in chat_format.CONTROL_STRINGS for t in own if s in t]
