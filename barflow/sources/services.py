"""Clients for the two outside services: market data and the broker.

They are called from inside tasks, so they hold only plain settings. Each comes for HTTP and for a shared
folder, as used by vendors and order gateways that exchange files. A passing failure raises `OSError`.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from typing import Protocol, TypeVar
from urllib import request
from urllib.error import HTTPError
from urllib.parse import quote

from pyarrow import fs

T = TypeVar("T")

# Answers that say nothing about the request itself, which may therefore be sent again.
_RETRYABLE_CLIENT_ERRORS = (401, 408, 425, 429)

# A broker's answer to a message whose id it has seen before.
_HTTP_CONFLICT = 409


class MarketData(Protocol):
    def daily_bars_csv(self, symbol: str, start: date, end: date) -> str | None:
        """CSV text with at least the symbol's bars from `start` and before `end`; None if it is unknown."""


class Broker(Protocol):
    def send(self, message: Mapping[str, object]) -> tuple[str, str | None]:
        """Deliver an order or cancellation; answer ``accepted`` or ``rejected`` with any detail.

        A ``message_id`` that the broker has seen before must have no further effect.
        """


@dataclass(frozen=True)
class RetryPolicy:
    """How often a call is tried, and the first pause in seconds, which doubles after each failure."""

    attempts: int = 4
    pause: float = 1.0

    def call(self, action: Callable[..., T], *arguments: object) -> T:
        for attempt in range(self.attempts - 1):
            try:
                return action(*arguments)
            except OSError:
                time.sleep(self.pause * 2**attempt)
        return action(*arguments)


def create_market_data_client(address: str) -> MarketData:
    """The client for an http(s) URL template, or for the URI of a folder."""
    return HttpMarketData(address) if _is_http(address) else FolderMarketData(address)


def create_broker_client(
    address: str, credential_variable: str | None = None
) -> Broker:
    """The client for an http(s) URL or a folder's URI. The named environment variable holds any authorization."""
    if not _is_http(address):
        return FolderBroker(address)
    secret = os.environ.get(credential_variable) if credential_variable else None
    return HttpBroker(address, {"Authorization": secret} if secret else {})


def _is_http(address: str) -> bool:
    return address.startswith(("http://", "https://"))


def _fetch(target: str | request.Request, timeout: float) -> str:
    try:
        with request.urlopen(target, timeout=timeout) as response:
            return response.read().decode(errors="replace")
    except HTTPException as error:
        raise ConnectionError(f"broken answer: {error!r}") from error


@dataclass(frozen=True)
class HttpMarketData:
    """A web service whose address has the fields ``{symbol}``, ``{start}`` and ``{end}``."""

    url_template: str
    timeout: float = 30.0

    def daily_bars_csv(self, symbol: str, start: date, end: date) -> str | None:
        url = self.url_template.format(
            symbol=quote(symbol, safe=""), start=start, end=end
        )
        try:
            return _fetch(url, self.timeout)
        except HTTPError as error:
            if error.code == 404:
                return None
            raise


@dataclass(frozen=True)
class FolderMarketData:
    """A folder, given as a URI, that holds each symbol's whole history as ``<percent-encoded symbol>.csv``."""

    folder: str

    def daily_bars_csv(self, symbol: str, start: date, end: date) -> str | None:
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        try:
            with filesystem.open_input_stream(
                f"{root}/{quote(symbol, safe='')}.csv"
            ) as stream:
                return stream.read().decode(errors="replace")
        except FileNotFoundError:
            return None


@dataclass(frozen=True)
class HttpBroker:
    """An endpoint that takes each message as JSON and honours the ``Idempotency-Key`` header."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout: float = 30.0

    def send(self, message: Mapping[str, object]) -> tuple[str, str | None]:
        headers = {
            **self.headers,
            "Content-Type": "application/json",
            "Idempotency-Key": message["message_id"],
        }
        post = request.Request(self.url, json.dumps(message).encode(), headers)
        try:
            return "accepted", _fetch(post, self.timeout)
        except HTTPError as error:
            if error.code == _HTTP_CONFLICT:
                return "accepted", "already known"
            if error.code >= 500 or error.code in _RETRYABLE_CLIENT_ERRORS:
                raise
            return "rejected", f"{error.code} {error.reason}"


@dataclass(frozen=True)
class FolderBroker:
    """A gateway that picks messages up from ``<folder>/<account_id>/<message_id>.json`` and leaves them there.

    Message ids sort in the order of sending, and so does a listing of the files.
    """

    folder: str

    def send(self, message: Mapping[str, object]) -> tuple[str, str | None]:
        filesystem, root = fs.FileSystem.from_uri(self.folder)
        inbox = f"{root}/{message['account_id']}"
        target = f"{inbox}/{message['message_id']}.json"
        if filesystem.get_file_info(target).type == fs.FileType.NotFound:
            # The gateway must never see half a message, so it gets its name only once it is whole.
            draft = f"{inbox}/.{uuid.uuid4().hex}"
            filesystem.create_dir(inbox)
            with filesystem.open_output_stream(draft) as stream:
                stream.write(json.dumps(message).encode())
            filesystem.move(draft, target)
        return "accepted", None
