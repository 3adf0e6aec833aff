"""Model services reached over HTTP, as a backend for batch inference."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from intentarena.operators.inference import is_finish_event


class HttpBackend:
    """Posts each payload to ``url`` with a bearer token and yields the answer line by line until its finish event.

    The token is read from the environment variable ``token_variable`` on the
    executor, so it is never part of a plan, a table or a log. ``timeout`` is
    in seconds without data. ``open_url`` stands for ``urllib``'s opener.
    """

    def __init__(self, url: str, token_variable: str = "MODEL_SERVICE_TOKEN", timeout: float = 60, open_url: Callable = urlopen):
        self.url, self.token_variable, self.timeout, self.open_url = url, token_variable, timeout, open_url

    def __call__(self, request_id: str, payload: str) -> tuple[int, str | None, str | Iterator[str]]:
        headers = {"Authorization": f"Bearer {os.environ[self.token_variable]}", "Content-Type": "application/json", "X-Request-Id": request_id}
        try:
            response = self.open_url(Request(self.url, payload.encode(), headers, method="POST"), timeout=self.timeout)
        except HTTPError as refused:
            with refused:
                return refused.code, str(refused.reason), refused.read().decode("utf-8", "replace")
        return response.status, None, self._lines(response)

    def _lines(self, response) -> Iterator[str]:
        with response:
            for line in response:
                text = line.decode("utf-8", "replace")
                yield text
                if is_finish_event(text):
                    return
