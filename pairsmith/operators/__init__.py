"""DataFrame operators: sampling, dedup, ordering, prompts, inference, call logs, profiles, sketches."""
