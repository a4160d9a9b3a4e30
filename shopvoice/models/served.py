"""HTTP client for a language model served through a chat-completions API."""

from __future__ import annotations

import json
import os
import random
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from shopvoice.models.inference import Answer, Ask, ModelError

_RETRYABLE_STATUS_CODES = {408, 429, 500, 502, 503, 504}
_TRUNCATED_FINISH_REASONS = {"length", "content_filter"}

Transport = Callable[[str, bytes, Mapping[str, str], float], bytes]


def post(url: str, body: bytes, headers: Mapping[str, str], timeout: float) -> bytes:
    with urlopen(Request(url, body, dict(headers)), timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class ServedModel:
    """Sends up to ``concurrency`` parallel requests per task, retrying with backoff on rate limits and cold starts.

    The access token is read on the executors from the environment variable named by ``token_variable``, so it
    never appears in query plans or logs. A response truncated at ``max_tokens`` is an error for that prompt.
    Once ``outage_after`` consecutive prompts have exhausted their retries, a circuit breaker opens: the task
    stops sending requests and fails its remaining prompts immediately.
    """

    url: str
    name: str
    token_variable: str | None = None
    concurrency: int = 8
    attempts: int = 5
    first_wait_seconds: float = 1.0
    timeout_seconds: float = 120.0
    outage_after: int = 8
    max_tokens: int = 400
    transport: Transport = post

    def __call__(self) -> Ask:
        headers = {"Content-Type": "application/json"}
        if self.token_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.token_variable]}"

        consecutive_failures: list[Exception] = []

        def complete_prompt(prompt: str) -> Answer:
            if len(consecutive_failures) >= self.outage_after:
                return ModelError("not sent, because the endpoint seems to be down")
            try:
                completion = self._complete(prompt, headers)
            except Exception as error:
                if _is_retryable(error):
                    consecutive_failures.append(error)
                return error
            consecutive_failures.clear()
            return completion

        def complete_batch(prompts: list[str]) -> list[Answer]:
            with ThreadPoolExecutor(self.concurrency) as pool:
                return list(pool.map(complete_prompt, prompts))

        return complete_batch

    def paced(self, throttle: Callable[[], None]) -> ServedModel:
        """Return a rate-limited copy of this model that calls ``throttle`` before every request, including retries."""

        def throttled_transport(*args: object) -> bytes:
            throttle()
            return self.transport(*args)

        return replace(self, transport=throttled_transport)

    def _complete(self, prompt: str, headers: Mapping[str, str]) -> str:
        messages = [{"role": "user", "content": prompt}]
        body = json.dumps(
            {
                "model": self.name,
                "messages": messages,
                "temperature": 0,
                "max_tokens": self.max_tokens,
            }
        )
        attempt = 1
        while True:
            try:
                response = self.transport(
                    self.url, body.encode(), headers, self.timeout_seconds
                )
                break
            except OSError as error:
                if not _is_retryable(error) or attempt >= self.attempts:
                    raise
                backoff = (
                    self.first_wait_seconds
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1.5)
                )
                time.sleep(
                    max(
                        backoff,
                        min(_get_retry_after_seconds(error), self.timeout_seconds),
                    )
                )
            attempt += 1
        choice = json.loads(response)["choices"][0]
        if choice.get("finish_reason") in _TRUNCATED_FINISH_REASONS:
            raise ModelError(f"the reply was cut off ({choice['finish_reason']})")
        return choice["message"]["content"]


def _is_retryable(error: Exception) -> bool:
    return (
        error.code in _RETRYABLE_STATUS_CODES
        if isinstance(error, HTTPError)
        else isinstance(error, OSError)
    )


def _get_retry_after_seconds(error: OSError) -> float:
    """Return the ``Retry-After`` header in seconds, or 0 if it is missing or not an integer."""
    retry_after = (getattr(error, "headers", None) or {}).get("Retry-After", "")
    return float(retry_after) if retry_after.isdecimal() else 0.0
