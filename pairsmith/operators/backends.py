"""Inference backends, instantiated on executors.

A backend is built from a picklable :class:`BackendSpec` inside each task,
loaded on the task's first batch and released in a ``finally`` block, so a
model is loaded once per task and never on the driver. Model runtimes
(``transformers``, ``vllm``, ``unsloth``) are imported only inside
``load``; a missing runtime is an ``ImportError`` there.

Every backend also has a dry-run mode that replaces the model with a
digest of the prompt (``'r-' + md5(prompt)``), shaped like that backend's
real output (prompt echoed or not). Dry runs exercise the whole data path --
partitioning, batching, load/unload, attachment, saving -- without a GPU,
and their output is exact, so it can be checked.
"""

from __future__ import annotations

import hashlib
import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Any

from pyspark import TaskContext

# Sampling defaults of the local backends.
DEFAULT_MAX_NEW_TOKENS = 512
DEFAULT_TEMPERATURE = 0.7
DEFAULT_TOP_P = 0.9

# torch dtypes accepted by the transformers backend; others mean float16.
TORCH_DTYPES = ("float16", "bfloat16", "float32")


def digest_response(prompt: str, seed: Any = None) -> str:
    """The stand-in model output: ``'r-' + md5(prompt[:seed])`` in hex."""
    text = prompt if seed is None else f"{prompt}:{seed}"
    return "r-" + hashlib.md5(text.encode("utf-8")).hexdigest()


def own_gpus() -> list[str]:
    """Make the GPUs that Spark assigned to this task the only visible ones.

    Call it before a model runtime is imported, since runtimes read the
    variable once. Tasks on one node then never share a device by accident.
    Without a GPU resource nothing changes and the list is empty.
    """
    context = TaskContext.get()
    assigned = context.resources().get("gpu") if context else None
    if assigned:
        os.environ["CUDA_VISIBLE_DEVICES"] = ",".join(assigned.addresses)
    return list(assigned.addresses) if assigned else []


class Backend(ABC):
    """One model, loaded once per task.

    A subclass says how to load a runtime and how to answer prompts with it.
    That it is loaded before use, and dry runs, are settled here for all.
    """

    #: rows passed to one ``generate`` call
    batch_size: int = 64
    #: whether the runtime returns the prompt before its continuation
    repeats_prompt = False

    def __init__(self, options: dict[str, Any]):
        self.options = {k: v for k, v in options.items() if v is not None}
        self.dry_run = bool(self.options.get("dry_run"))
        self._loaded = False

    def load(self) -> None:
        if not self.dry_run:
            self.gpus = own_gpus()
            self._load_runtime()
        self._loaded = True

    def unload(self) -> None:
        self._loaded = False
        self._release_runtime()

    def generate(self, prompts: list[str], seeds: list[Any] | None = None) -> list[str]:
        """One response per prompt, in order."""
        if not self._loaded:
            raise RuntimeError(f"{type(self).__name__} is not loaded; load() comes first")
        if not self.dry_run:
            return self._generate(prompts, seeds)
        answers = map(digest_response, prompts, seeds or [None] * len(prompts))
        return [p + a if self.repeats_prompt else a for p, a in zip(prompts, answers)]

    def sampling(self) -> dict[str, float]:
        """Temperature and nucleus size, by the names that all runtimes use."""
        return {"temperature": self.options.get("temperature", DEFAULT_TEMPERATURE), "top_p": self.options.get("top_p", DEFAULT_TOP_P)}

    def new_tokens(self) -> int:
        return self.options.get("max_new_tokens", DEFAULT_MAX_NEW_TOKENS)

    def _release_runtime(self) -> None:
        """Drop what loading added, which frees its device memory."""
        for name in ("engine", "tokenizer"):
            self.__dict__.pop(name, None)

    @abstractmethod
    def _load_runtime(self) -> None: ...

    @abstractmethod
    def _generate(self, prompts: list[str], seeds: list[Any] | None) -> list[str]: ...


class DigestBackend(Backend):
    """A model stand-in: returns ``'r-' + md5(prompt)`` for each prompt."""

    batch_size = 1024

    def __init__(self, options: dict[str, Any]):
        super().__init__({**options, "dry_run": True})

    def _load_runtime(self) -> None:
        pass

    def _generate(self, prompts, seeds):
        raise AssertionError("unreachable")


class CausalBackend(Backend):
    """Models that run in this process on padded token batches.

    Prompts of a batch are padded on the left, so every continuation starts at
    the same place. With seeds, each row is sampled alone under its own seed and
    gets the same text whatever else is in its batch.
    """

    repeats_prompt = True

    def _generate(self, prompts, seeds):
        import torch

        if seeds is None:
            return self._sample(torch, prompts)
        texts = []
        for prompt, seed in zip(prompts, seeds):
            torch.manual_seed(int(seed) % (1 << 63))
            texts += self._sample(torch, [prompt])
        return texts

    def _sample(self, torch, prompts: list[str]) -> list[str]:
        pad = self.tokenizer
        pad.padding_side = "left"
        if pad.pad_token is None:
            pad.pad_token = pad.eos_token
        sampled = self.options.get("do_sample", True)
        batch = pad(prompts, padding=True, return_tensors="pt").to(self.engine.device)
        with torch.inference_mode():
            tokens = self.engine.generate(**batch, max_new_tokens=self.new_tokens(), do_sample=sampled,
                                          pad_token_id=pad.pad_token_id, **(self.sampling() if sampled else {}))
        fresh = pad.batch_decode(tokens[:, batch["input_ids"].shape[1]:], skip_special_tokens=True)
        return [prompt + text for prompt, text in zip(prompts, fresh)]


class TransformersBackend(CausalBackend):
    """A transformers model in mini-batches of ``batch_size`` (default 4)."""

    def __init__(self, options: dict[str, Any]):
        super().__init__(options)
        self.batch_size = int(self.options.get("batch_size", 4))

    def torch_dtype_name(self) -> str:
        name = self.options.get("torch_dtype")
        return name if name in TORCH_DTYPES else TORCH_DTYPES[0]

    def _load_runtime(self) -> None:
        import transformers

        source, where = self.options["model_name"], self.options.get("device", "auto")
        self.tokenizer = transformers.AutoTokenizer.from_pretrained(source)
        self.engine = transformers.AutoModelForCausalLM.from_pretrained(source, torch_dtype=self.torch_dtype_name(), device_map=where)


class UnslothBackend(CausalBackend):
    """A 4-bit model, one prompt at a time."""

    batch_size = 1

    def _load_runtime(self) -> None:
        import unsloth

        limits = {"max_seq_length": 2048, "load_in_4bit": True, "dtype": None}
        chosen = {name: self.options.get(name, default) for name, default in limits.items()}
        self.engine, self.tokenizer = unsloth.FastLanguageModel.from_pretrained(self.options["model_name"], **chosen)
        unsloth.FastLanguageModel.for_inference(self.engine)


class VllmBackend(Backend):
    """vLLM: a whole batch in one call, split over the GPUs of the task."""

    batch_size = 256

    def _load_runtime(self) -> None:
        import vllm

        limits = {"gpu_memory_utilization": 0.9, "max_model_len": 4096, "tensor_parallel_size": max(1, len(self.gpus))}
        self.engine = vllm.LLM(self.options["model_name"], **{name: self.options.get(name, default) for name, default in limits.items()})

    def _generate(self, prompts, seeds):
        import vllm

        plans = [vllm.SamplingParams(max_tokens=self.new_tokens(), seed=None if seed is None else int(seed) % (1 << 63), **self.sampling())
                 for seed in seeds or [None] * len(prompts)]
        return [answer.outputs[0].text for answer in self.engine.generate(prompts, plans)]


# Backend names a run spec may give as model_type.
REGISTRY: dict[str, type[Backend]] = {
    "hf_transformers": TransformersBackend,
    "vllm": VllmBackend,
    "unsloth": UnslothBackend,
    "digest": DigestBackend,
}


@dataclass(frozen=True)
class BackendSpec:
    """A picklable description of a backend, checked on the driver.

    ``name`` is a registered backend name or a :class:`Backend` subclass
    (which executors must be able to import).
    """

    name: str | type
    options: dict[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if isinstance(self.name, type) and issubclass(self.name, Backend):
            return
        if self.name not in REGISTRY:
            raise ValueError(f"no backend is called {self.name!r}; there are {', '.join(REGISTRY)}")

    def build(self) -> Backend:
        cls = self.name if isinstance(self.name, type) else REGISTRY[self.name]
        return cls(self.options)
