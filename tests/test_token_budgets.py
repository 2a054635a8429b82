"""Token counts by lists of joins, against the rule applied step by step."""

import random
from collections import defaultdict

import pytest

from pairsmith.functions.merges import TokenCounter
from pairsmith.plans import run_jobs, token_budgets
from pairsmith.sources.tables import read_table


def plain_count(text, merges):
    tokens, rank = list(text.replace(" ", "▁")), {tuple(m.split(" ")): k for k, m in reversed(list(enumerate(merges)))}
    while due := [(rank[pair], k) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in rank]:
        k = min(due)[1]
        tokens[k:k + 2] = ["".join(tokens[k:k + 2])]
    return len(tokens)


def test_counts_follow_the_rule():
    merges = ["a a", "b a", "▁ a", "aa aa", "a b", "▁a aa", "aa b", "▁ b", "a a"]
    counter, rng = TokenCounter(merges), random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("aaab ▁é", k=rng.randint(0, 24)))
        assert counter.count(text) == plain_count(text, merges)
    assert counter.count("a" * 200_000) == 50_000


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_budgets_of_all_splits(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    cards = {r.model_name: r for r in read_table(spark, root, "model_cards").collect()}
    rows, found = defaultdict(list), {r.run_id: r for r in token_budgets.split_token_budget(spark, root).collect()}
    for r in read_table(spark, root, "source_rows").select("dataset", "subset", "split", "instruction").collect():
        rows[r.dataset, r.subset, r.split].append(r.instruction)
    specs = run_jobs.valid_specs(spark, root, "huggingface")
    assert found.keys() == {s.run_id for s in specs}
    for s in specs:
        texts, card, r = rows[s.dataset_name, s.subset, s.split or "train"], cards.get(s.model_name), found[s.run_id]
        assert r.n_prompts == len(texts)
        if card is None:
            assert (r.n_fit, r.prompt_tokens, r.longest) == (None, None, None)
        elif sum(map(len, filter(None, texts))) < 30_000:
            tokens = [plain_count(s.template.format(text=t), card.merges) for t in map(str, texts)]
            fit = sum(n + (s.max_new_tokens or 512) <= card.context_length for n in tokens)
            assert (r.n_fit, r.prompt_tokens, r.longest) == (fit, sum(tokens), max(tokens, default=None))
