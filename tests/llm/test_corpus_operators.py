"""The corpus operators against brute force, round trips and defined results for odd rows.

All texts, chat turns, secrets and pages here are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import corpus_pipeline
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sprayguard.llm import chat_format, language_id, neighbour_graph, packing, piece_sampling, quality_rules, queries, secret_scan, simhash, token_counts
from sprayguard.llm.components import connected_components
from sprayguard.llm.page_text import extract_text, main_text
from sprayguard.llm.word_tokens import read_tokenizer
from sprayguard.sources.io import BatchLog

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, word string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice(["apple", "tree", "rain", "leaf", "über", "spray", "bloom", "soil"]) + rng.choice(["", "s", "ing", ","]) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, repeated, empty, null and very long texts, with columns that clash with inner names."""
    long = " ".join(words(1, 30_000))
    texts = [None, "", " \t\n", "one", "Same text here now", "same TEXT here now", long, long + " end", "a\nb\na\n\na", "🎉 é́ %3C </s>"]
    texts += [" ".join(words(i, 60)) for i in range(2, 20)] + [" ".join(words(99, 9)) + " x " + " ".join(words(99, 9))]
    rows = [(i, t, "en", None, 0, -i, "w") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(None, "word_bpe_49k.json")


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, None), (140, 100), (100, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 141)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_matches_brute_force(spark, docs):
    rows = simhash.simhash_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    prints = {r.id: r.fingerprint % (1 << 64) for r in rows}
    assert all(prints[i] == brute_fingerprint(t) for i, t in texts.items())
    assert {r.id: r.component for r in rows} == brute_groups(prints)
    assert simhash.simhash_duplicates(docs.limit(0)).count() == 0


def brute_groups(prints):
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_fingerprint_index_finds_every_pair_at_three_bits(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 5)  # so that lists are cut into cells
    rng = random.Random(3)
    prints = {}
    for i in range(40):
        at = rng.getrandbits(64)
        for j in range(3):
            prints[3 * i + j] = at
            for bit in rng.sample(range(64), 3):
                at ^= 1 << bit
    signed = [(i, x - (1 << 64) if x >> 63 else x) for i, x in prints.items()]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "node long, fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for i in prints} == brute_groups(prints)


def test_quality_measures_match_brute_force(docs):
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality_rules.quality_report(docs).collect():
        text = texts[r.doc_id]
        w, seen, repeated, runs = WORDS.findall(text), set(), 0, defaultdict(list)
        for line in text.split("\n"):
            repeated += bool(WORDS.search(line)) and line in seen
            seen.add(line)
        for i in range(len(w) - 7):
            runs[tuple(w[i : i + 8])].append(i)
        covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_rules.quality_report(docs).where("rejected_by IS NULL").count() > 0
    assert quality_rules.quality_report(docs.limit(0)).count() == 0


def test_secret_spans(spark):
    uuid = "123e4567-e89b-12d3-a456-426614174000"
    rows = [(1, None), (2, ""), (3, "secret=token: abcdefgh"), (4, "🎉 API_KEY = 'abc123def'"), (5, "AKIA" + "B" * 16 + " " + "0a" * 12),
            (6, f"k Zx9Qw3Er7Ty1Ui5Op8As2Df4 {uuid}"), (7, "token=abcdef1 token=abcdef2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in secret_scan.find_secrets(docs).collect()}
    assert spans == {1: [], 2: [], 3: [], 4: [("assign", 2, 22)], 5: [("access", 0, 20), ("hex", 21, 45)], 6: [("random", 2, 26)],
                     7: [("assign", 0, 13), ("assign", 14, 27)]}
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs).collect()}
    assert masked[1] is None and masked[4] == "🎉 [secret]'" and masked[6] == f"k [secret] {uuid}" and masked[7] == "[secret] [secret]"


def test_sliding_entropy_matches_each_window(spark):
    value = "aab1c2d3e4f5aaaaaaaaaaaaaaaab7k9zz"
    def entropy(w):
        return -sum(n / len(w) * np.log2(n / len(w)) for n in Counter(w).values())
    found = spark.range(1).select(secret_scan.peak_entropy(F.lit(value), 20)).first()[0]
    assert found == pytest.approx(max(entropy(value[i : i + 20]) for i in range(len(value) - 19)))


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "b</s><s>x\ny %3C"), (1, 0, "user", "[INST] <|image|>"), (1, 2, None, None), (1, None, "a\nb", "z"), (2, 0, "assistant", "é🎉"), (2, 0, "assistant", "é🎉")]
    found = chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.conv_id: r for r in found.collect()}
    assert got[1].turns_sha256 == sha("a\nb\nz\nuser\n[INST] <|image|>\nassistant\nb</s><s>x\ny %3C\n\n\n")
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (4, 15, sha("b</s><s>x\ny %3C"))
    assert (got[2].n_turns, got[2].loss_sha256) == (2, sha("é🎉é🎉"))


def test_attachments_leave_ordered_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 576), ("text", " <|image|>", None, None), ("audio", None, "b.wav", 3)]
    turns = spark.createDataFrame([(1, 0, "user", parts), (2, 0, "user", None)], f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    found = {r.conv_id: r for r in chat_format.format_conversations(turns).collect()}
    assert found[1].formatted == "<s>user\nsee <|image|> %3C|image|><|audio|></s>"
    assert [(a.kind, a.ref, a.tokens) for a in found[1].attachments] == [("image", "a.png", 576), ("audio", "b.wav", 75)]
    assert found[1].attachment_tokens == 651 and found[2].attachments == []


def test_packing_places_every_token_once(docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    rows = packing.pack_documents(docs, tokenizer, capacity=64, pieces_per_task=100, with_ids=True).collect()
    sequences, ids = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        sequences[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id, r.piece].append(r.ids)
    for placed in sequences.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 64
    for r in docs.distinct().collect():
        whole = [i for (doc, _), p in ids.items() if doc == r.doc_id for i in p[0]]
        assert whole == [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 64 + 100 / 64 + 2
    assert packing.pack_documents(docs.limit(0), tokenizer).count() == 0


def test_best_fit_closes_the_fullest_first():
    packer = packing.BestFit(10, most_open=2)
    assert [packer.place(n) for n in (6, 7, 3, 5, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert packer.place(9) == (3, 0) and packer.place(8) == (4, 0)  # closes the sequence with one token left
    assert packer.place(1) == (4, 8)


def test_sampled_pieces_restore_every_text(docs):
    model = piece_sampling.read_model(None, "piece_bpe_32k.model")
    first = {r.id: r for r in piece_sampling.sample_pieces(docs, model).collect()}
    again = {r.id: r.ids for r in piece_sampling.sample_pieces(docs.repartition(1), model).collect()}
    other = {r.id: r.ids for r in piece_sampling.sample_pieces(docs, model, seed=1).collect()}
    assert all(r.restored for r in first.values()) and {i: r.ids for i, r in first.items()} == again != other
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    decoded = piece_sampling.decode_pieces(piece_sampling.sample_pieces(docs, model), model)
    assert {r.id: r.text for r in decoded.collect()} == texts


def test_language_model_on_held_out_texts(spark):
    rng = random.Random(0)
    made = {"a": ["the", "of", "and", "house", "that"], "b": ["der", "und", "haus", "nicht", "für"], "c": ["les", "été", "maison", "avec", "pour"]}
    rows = [(i, " ".join(rng.choices(made[lang], k=12)), lang) for i, lang in enumerate(rng.choices("abc", k=300))]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "12 !?", "b"), (902, "the house", None)], "doc_id long, text string, lang string")
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    found = language_id.predict_languages(docs, model)
    joined = found.join(docs, found.id == docs.doc_id).where(language_id.held_out() & (F.col("id") < 900)).collect()
    assert len(joined) > 40 and np.mean([r.lang == r.lang_pred for r in joined]) > 0.97
    odd = {r.id: (r.lang_pred, r.accepted) for r in found.where("id >= 900").collect()}
    assert odd == {900: ("und", False), 901: ("und", False), 902: ("a", True)}
    nothing = language_id.fit_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_main_text_of_pages(spark):
    page = """<title>t</title><header><h1>Site</h1></header><nav><a href=x>Home</a></nav><main><article><header><h1>Title &amp; co</h1></header>
    <p>Hello <a href='x'>wor</a>ld.<script>"</p>"</script><aside>no</aside><section class='comments'><p>first!</p></section><p>End&nbsp;now</p></article>
    <div class='related'><article>other</article></div></main><div class="cookie-notice">We use</div><footer>&copy;</footer>"""
    assert main_text(page) == "Title & co Hello world. End now"
    plain = "<ul><li><a href=a>Home</a><li><a href=b>About us</a></ul><p>" + " ".join(words(5, 40)) + "<p>" + " ".join(words(6, 50)) + "<p><a href=c>Legal</a>"
    assert main_text(plain) == " ".join([*words(5, 40), *words(6, 50)])
    rows = spark.createDataFrame([(1, None, "u"), (2, "", "u"), (3, "<p", "u"), (4, page, "u")], "page_id long, html string, words string")
    assert {r.page_id: len(r.text) for r in extract_text(rows).collect()} == {1: 0, 2: 0, 3: 0, 4: 31}


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    near = np.vstack([centres + 0.1 * rng.normal(size=centres.shape) for _ in range(6)] + [rng.normal(size=(100, 16))])
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0, 2.0], near[0].tolist()]
    rows = [(i, v, "x") for i, v in enumerate([*near.tolist(), *odd])]
    found = {r.id: r for r in neighbour_graph.embedding_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")).collect()}
    usable = {i: v for i, v, _ in rows if i < len(near) or i == len(rows) - 1}
    units = np.array(list(usable.values())) / np.linalg.norm(list(usable.values()), axis=1, keepdims=True)
    links = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert len(found) == len(rows)
    assert [found[i].n_links for i in usable] == links.tolist()
    assert all(found[i].n_links == 0 and found[i].component == i for i in range(len(near), len(rows) - 1))
    assert found[len(rows) - 1].component == 0


@pytest.mark.parametrize("around, own", [("content-sidebar-wrap", ""), ("sidebar", ""), ("", "post category-social"), ("", "post social")])
def test_class_names_do_not_hide_an_article(around, own):
    page = f"<nav>Home</nav><div class='{around}'><main><article class='{own}'><p>Hello world.<p class=share>Tell all</p></article></main></div>"
    assert main_text(page.replace("<p class=share>Tell all</p>", "<div class=share>Tell all</div>")) == "Hello world."


def test_self_closing_drawing_leaves_the_text():
    assert main_text("<article><svg class='x' /><p>Hello</p><svg><path/>no</svg> world</article>") == "Hello world"


def test_one_document_of_each_group_of_copies_stays(spark):
    a, b = " ".join(words(1, 60)), " ".join(words(2, 60))
    rows = [(5, a), (5, a), (7, a), (None, a), (None, None), (5, b), (3, b), (8, " ".join(words(3, 60)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], *rows[3:5], *rows[6:]])


def test_links_between_groups_of_copies_are_found(spark):
    rng = np.random.default_rng(1)
    rows, expected = [], {}
    for pair, (copies, noise) in enumerate([(3, 0.0), (12, 0.0), (30, 1e-3), (60, 1e-3)] * 3):
        a, b = np.linalg.qr(rng.normal(size=(32, 2)))[0].T
        for centre in (a, 0.92 * a + (1 - 0.92**2) ** 0.5 * b):
            for _ in range(copies):
                expected[len(rows)] = (2 * copies - 1, pair)
                rows.append((len(rows), (centre + noise * rng.normal(size=32)).tolist()))
    first = {pair: min(i for i, (_, p) in expected.items() if p == pair) for _, pair in expected.values()}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r.id: (r.n_links, r.component) for r in neighbour_graph.embedding_duplicates(vectors).collect()}
    assert found == {i: (n, first[pair]) for i, (n, pair) in expected.items()}


def test_vectors_of_every_length_are_linked(spark):
    vectors = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [1.0, 0.0, 0.0], [2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.id: (r.n_links, r.component) for r in neighbour_graph.embedding_duplicates(rows).collect()}
    assert found == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6)}
    assert neighbour_graph.embedding_duplicates(rows.limit(0)).count() == 0


def test_missed_links_are_searched_on_or_an_error(spark, monkeypatch):
    vectors = spark.createDataFrame([(i, [1.0, i / 100]) for i in range(4)], "vec_id long, embedding array<double>")
    shares = iter([0.5, 0.6, 0.7, 0.96])
    monkeypatch.setattr(neighbour_graph, "audited_recall", lambda *_: next(shares))
    assert {r.n_links for r in neighbour_graph.embedding_duplicates(vectors).collect()} == {3}
    assert next(shares, None) is None
    monkeypatch.setattr(neighbour_graph, "MOST_REPEATS", 1)
    monkeypatch.setattr(neighbour_graph, "audited_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError, match="0.500 of the links"):
        neighbour_graph.embedding_duplicates(vectors)
    assert neighbour_graph.sortings_for(100) == 10 < neighbour_graph.sortings_for(10**6) < neighbour_graph.sortings_for(10**7) < 100


def test_corpus_totals_come_from_inserts_revisions_and_deletes(spark, tmp_path, tokenizer):
    rows = [(i, "ab"[i % 2], "en", " ".join(words(i, 20))) for i in range(200)] + [(None, "a", "en", "no id"), (300, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    states = [{r.doc_id: r.text for r in state.collect()} for state in queries.document_states(docs)]
    for old, new in zip(states[:-1], states[1:], strict=True):
        assert new.keys() - old.keys() and old.keys() - new.keys() and any(old[i] != new[i] for i in old.keys() & new.keys())
    log = BatchLog(spark, str(tmp_path / "counts"))
    token_counts.count_batch(docs, log, 0, tokenizer, "word_bpe_49k")
    found = queries.corpus_token_totals(spark, str(tmp_path))
    assert Counter(found.collect()) == Counter(token_counts.token_totals(spark, log).collect())


def test_token_totals_follow_changes(spark, docs, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(tokenizer)
    log = BatchLog(spark, str(tmp_path / "counts"))
    assert token_counts.token_totals(spark, log).count() == 0

    def recount(rows):
        n = defaultdict(lambda: [0, 0])
        for r in rows.collect():
            n[r.source, r.lang][0] += 1
            n[r.source, r.lang][1] += len(plain.encode(r.text or "", add_special_tokens=False).ids)
        return {k: tuple(v) for k, v in n.items()}

    def totals():
        return {(r.source, r.lang): (r.n_docs, r.n_tokens) for r in token_counts.token_totals(spark, log).collect()}

    token_counts.count_batch(docs, log, 0, tokenizer, "v1")
    assert totals() == recount(docs)
    changed = docs.where("doc_id <> 6").withColumn("text", F.when(F.col("doc_id") == 3, "now three words").otherwise(F.col("text")))
    changed = changed.withColumn("source", F.when(F.col("doc_id") == 9, "moved").otherwise(F.col("source")))
    for batch in (1, 1, 2):
        token_counts.count_batch(changed, log, batch, tokenizer, "v1")
        assert totals() == recount(changed)
