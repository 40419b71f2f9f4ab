"""Tests for chat model calls. The URL, API key and messages are fake, and no requests are sent."""

import io
import json
import urllib.error
from unittest.mock import patch

import pytest

from tests.support import assert_same_rows
from tillhouse.plans.assistant import answer_questions
from tillhouse.retrieval.answers import (
    API_KEY_ENV_VAR,
    MODEL_SETTING,
    NOT_CONFIGURED_MESSAGE,
    URL_SETTING,
    ChatEndpoint,
)
from tillhouse.session import session_settings
from tillhouse.sources.tables import create_local_dataframe

ENDPOINT = ChatEndpoint(
    "https://chat.invalid/v1/chat/completions", "some-model", retry_pauses=(0, 0)
)


def make_chat_response(text):
    return io.BytesIO(
        json.dumps({"choices": [{"message": {"content": text}}]}).encode()
    )


def make_http_error(status):
    return urllib.error.HTTPError(ENDPOINT.url, status, "refused", {}, None)


@pytest.fixture
def prompts(spark):
    rows = [(1, "How much?", 1, "A sale.", "fine"), (2, "And then?", 0, "", "broken")]
    return create_local_dataframe(
        spark,
        rows,
        "question_id bigint, question string, hits int, context string, request string",
    )


def test_retries_rate_limited_request_with_model_and_api_key(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    with patch(
        "urllib.request.urlopen",
        side_effect=[make_http_error(429), make_chat_response("Twelve.")],
    ) as mock_urlopen:
        assert ENDPOINT('{"temperature": 0.2}') == "Twelve."
    request = mock_urlopen.call_args.args[0]
    assert json.loads(request.data) == {"temperature": 0.2, "model": "some-model"}
    assert request.get_header("Authorization") == "Bearer made-up-key"


@pytest.mark.parametrize(("status", "attempts"), [(401, 1), (503, 3)])
def test_raises_on_non_retryable_error_or_exhausted_retries(status, attempts):
    with patch(
        "urllib.request.urlopen", side_effect=make_http_error(status)
    ) as mock_urlopen, pytest.raises(urllib.error.HTTPError):
        ENDPOINT("{}")
    assert mock_urlopen.call_count == attempts


def test_reads_endpoint_from_session_config(spark):
    assert ChatEndpoint.from_session(spark) is None
    with session_settings(
        spark, {URL_SETTING: ENDPOINT.url, MODEL_SETTING: ENDPOINT.model}
    ):
        assert ChatEndpoint.from_session(spark) == ChatEndpoint(
            ENDPOINT.url, ENDPOINT.model
        )


def test_failed_request_does_not_affect_other_answers(warehouse, prompts):
    def fake_model(request):
        if request == "broken":
            raise TimeoutError("too slow")
        return "Twelve."

    assert_same_rows(
        answer_questions(warehouse, prompts, fake_model),
        [
            (1, "How much?", "Twelve.", None, 1, "A sale."),
            (2, "And then?", None, "TimeoutError: too slow", 0, ""),
        ],
    )


def test_unconfigured_model_reports_error_and_preserves_context(warehouse, prompts):
    answers_df = answer_questions(warehouse, prompts, None).select(
        "answer", "error", "context"
    )
    assert_same_rows(
        answers_df,
        [(None, NOT_CONFIGURED_MESSAGE, "A sale."), (None, NOT_CONFIGURED_MESSAGE, "")],
    )
