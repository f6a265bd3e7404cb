"""Call user-supplied model endpoints from Spark tasks."""

import errno
import socket
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Endpoint = Callable[[Mapping[str, Any]], str]

_RESULT_SCHEMA = (
    "response string, source_used boolean, error_kind string, call_error string"
)
_UNREACHABLE_ERRNOS = (
    errno.EHOSTDOWN,
    errno.EHOSTUNREACH,
    errno.ENETDOWN,
    errno.ENETUNREACH,
)

CONNECTION_ERRORS = (ConnectionError, socket.gaierror)


@dataclass(frozen=True)
class Endpoints:
    """Primary and fallback endpoints. Each takes a request's columns and returns the response.

    The ``fallback`` is only tried after one of the ``connection_errors``: any other failure is
    specific to the request and would recur on the fallback. HTTP clients wrap connection errors in
    their own exceptions, so chained exceptions and ``reason`` attributes are also checked.
    """

    primary: Endpoint
    fallback: Endpoint | None = None
    connection_errors: tuple[type[Exception], ...] = CONNECTION_ERRORS

    def ask(self, request: Mapping[str, Any]) -> dict[str, Any]:
        """Send one request and return its result. Failures are recorded instead of raised."""
        result = self._attempt(self.primary, request)
        if result["error_kind"] == "connection" and self.fallback is not None:
            return {**self._attempt(self.fallback, request), "source_used": False}
        return {**result, "source_used": True}

    def _attempt(
        self, endpoint: Endpoint, request: Mapping[str, Any]
    ) -> dict[str, Any]:
        try:
            # Encode here so that a response that is not valid text fails only this request.
            return {"response": str.encode(endpoint(request)), "error_kind": None}
        except Exception as error:
            kind = (
                "connection"
                if any(map(self._is_connection_error, _iter_exception_chain(error)))
                else "other"
            )
            return {"error_kind": kind, "call_error": ascii(error)}

    def _is_connection_error(self, error: BaseException) -> bool:
        is_unreachable = (
            isinstance(error, OSError) and error.errno in _UNREACHABLE_ERRNOS
        )
        return is_unreachable or isinstance(error, self.connection_errors)


def _iter_exception_chain(error: BaseException) -> Iterator[BaseException]:
    """Yield ``error`` and every exception it wraps, without duplicates."""
    pending, seen = [error], set()
    while pending:
        error = pending.pop()
        if isinstance(error, BaseException) and id(error) not in seen:
            seen.add(id(error))
            yield error
            pending += [
                error.__cause__,
                error.__context__,
                getattr(error, "reason", None),
            ]
            pending += [*error.args, *getattr(error, "exceptions", ())]


def call_endpoints(
    requests: DataFrame, endpoints: Endpoints, concurrency: int = 1
) -> DataFrame:
    """Add ``response``, ``source_used``, ``error_kind`` and ``call_error`` to each request.

    Every action on the result calls the endpoints again, so write it to storage before using it.
    Each task uses a thread pool to make up to ``concurrency`` calls at a time.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_types = {field.name: pa.string() for field in result_schema} | {
        "source_used": pa.bool_()
    }

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with ThreadPoolExecutor(concurrency) as pool:
                results = list(pool.map(endpoints.ask, batch.to_pylist()))
            result_batch = pa.RecordBatch.from_pylist(results, pa.schema(arrow_types))
            yield pa.RecordBatch.from_arrays(
                batch.columns + result_batch.columns,
                batch.schema.names + result_batch.schema.names,
            )

    return requests.mapInArrow(
        infer_batches, StructType(requests.schema.fields + result_schema.fields)
    )
