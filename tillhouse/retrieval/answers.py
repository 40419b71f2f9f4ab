"""Send prepared requests to a hosted chat model from the executors."""

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_SETTING = "spark.tillhouse.chat.url"
MODEL_SETTING = "spark.tillhouse.chat.model"
# Read on the executors to keep the API key out of query plans, serialized tasks and logs.
API_KEY_ENV_VAR = "TILLHOUSE_CHAT_KEY"
NOT_CONFIGURED_MESSAGE = (
    f"No chat model is configured: set {URL_SETTING} and {MODEL_SETTING}."
)

ChatModel = Callable[[str], str]

_RETRYABLE_STATUS_CODES = (429, 500, 502, 503, 504)
_RESPONSE_TYPE = pa.struct([("answer", pa.string()), ("error", pa.string())])


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for a chat-completions API. Call it with a JSON request to get the answer."""

    url: str
    model: str
    timeout_seconds: float = 60
    retry_pauses: tuple[float, ...] = (1, 4, 16)

    @classmethod
    def from_session(cls, spark: SparkSession) -> "ChatEndpoint | None":
        """Create an endpoint from the session config, or return ``None`` if the URL or model is not set."""
        url = spark.conf.get(URL_SETTING, None)
        model = spark.conf.get(MODEL_SETTING, None)
        return cls(url, model) if url and model else None

    def __call__(self, request: str) -> str:
        for delay in self.retry_pauses:
            try:
                return self._post(request)
            except urllib.error.HTTPError as error:
                if error.code not in _RETRYABLE_STATUS_CODES:
                    raise
                time.sleep(delay)
        return self._post(request)

    def _post(self, request: str) -> str:
        body = json.dumps(json.loads(request) | {"model": self.model}).encode()
        http_request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(API_KEY_ENV_VAR):
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def add_answers(
    prompts: DataFrame, model: ChatModel | None, parallelism: int = 8
) -> DataFrame:
    """Call the model for each ``request`` and add ``answer`` and ``error`` columns.

    A failed call is recorded in ``error`` and does not affect other rows. Every action on the result calls the model
    again, so materialize it before reuse.
    """
    if model is None:
        return prompts.withColumns(
            {
                "answer": F.lit(None).cast("string"),
                "error": F.lit(NOT_CONFIGURED_MESSAGE),
            }
        )

    def call_model(request: str) -> dict[str, str]:
        try:
            return {"answer": model(request)}
        except (OSError, ValueError, LookupError) as error:
            return {"error": f"{type(error).__name__}: {error}"}

    @F.arrow_udf("answer string, error string")
    def call_model_udf(requests: pa.Array) -> pa.Array:
        return pa.array(
            [call_model(request) for request in requests.to_pylist()], _RESPONSE_TYPE
        )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate the call.
    reply_col = call_model_udf.asNondeterministic()("request")
    replies = prompts.repartition(parallelism, "question_id").withColumn(
        "reply", reply_col
    )
    return replies.select(*prompts.columns, "reply.answer", "reply.error")
