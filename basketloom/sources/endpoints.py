"""HTTP client and request/response formats for self-hosted LLM servers."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import getitem
from typing import NamedTuple

from basketloom.functions.large_json import refuse_constant
from basketloom.operators.inference import Request

TOP_P = 0.9


def _build_ollama_body(request: Request, model: str) -> dict:
    options = {
        "temperature": request.temperature,
        "top_p": TOP_P,
        "num_predict": request.max_tokens,
    }
    return {
        "model": model,
        "prompt": request.prompt,
        "stream": False,
        "options": options,
    }


def _build_chat_body(request: Request, model: str) -> dict:
    options = {"temperature": request.temperature, "max_tokens": request.max_tokens}
    return {
        "model": model,
        "messages": [{"role": "user", "content": request.prompt}],
        **options,
    }


def _make_completion_body_builder(
    max_tokens_key: str,
) -> Callable[[Request, str], dict]:
    return lambda request, _: {
        "prompt": request.prompt,
        "temperature": request.temperature,
        "top_p": TOP_P,
        max_tokens_key: request.max_tokens,
    }


class Provider(NamedTuple):
    path: str
    body: Callable[[Request, str], dict]
    answer_at: tuple[str | int, ...]


_CHAT_PROVIDER = Provider(
    "/v1/chat/completions", _build_chat_body, ("choices", 0, "message", "content")
)

# Each provider's URL path, request body builder, and JSON path to the generated text in the response.
PROVIDERS = {
    "ollama": Provider("/api/generate", _build_ollama_body, ("response",)),
    "lm_studio": _CHAT_PROVIDER,
    "localai": _CHAT_PROVIDER,
    "text_gen_webui": Provider(
        "/api/v1/generate",
        _make_completion_body_builder("max_new_tokens"),
        ("results", 0, "text"),
    ),
    "llamafile": Provider(
        "/completion", _make_completion_body_builder("n_predict"), ("content",)
    ),
}


def post_json(url: str, body: bytes, timeout: float) -> bytes:
    """POST a JSON payload and return the response body. Raises on a timeout or an HTTP error status."""
    request = urllib.request.Request(url, body, {"Content-Type": "application/json"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class Endpoint:
    """A model server client for use as `Model.ask`. Pass a custom `post` for authentication or connection pooling."""

    provider: str
    address: str
    model: str = ""
    timeout: float = 60.0
    post: Callable[[str, bytes, float], bytes] = post_json

    def __post_init__(self) -> None:
        if self.provider not in PROVIDERS:
            raise ValueError(
                f"unknown provider {self.provider!r}; choose one of {', '.join(PROVIDERS)}"
            )

    def __call__(self, request: Request) -> str | None:
        provider = PROVIDERS[self.provider]
        body = json.dumps(
            provider.body(request, self.model), ensure_ascii=False
        ).encode()
        response = self.post(
            self.address.rstrip("/") + provider.path, body, self.timeout
        )
        text = reduce(
            getitem,
            provider.answer_at,
            json.loads(response, parse_constant=refuse_constant),
        )
        return text.strip() if isinstance(text, str) else None
