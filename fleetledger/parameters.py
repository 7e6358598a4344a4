"""Parse string arguments into typed job parameters."""

from __future__ import annotations

import inspect
import json
import re
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin, get_type_hints

_TYPE_NAMES = {
    int: "int",
    float: "float",
    str: "str",
    Sequence: "list (as JSON)",
    Mapping: "map (as JSON)",
}
_NUMBER_PATTERNS = {
    int: r" *[+-]?[0-9]{1,18} *",
    float: r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *",
}


def get_parameter_types(job: Callable) -> dict[str, type]:
    """Return the types of a job's keyword-only number, string, list and map parameters, in signature order."""
    hints = get_type_hints(job)
    types = {}
    for name, parameter in inspect.signature(job).parameters.items():
        hint = hints.get(name)
        if type(None) in get_args(hint):
            hint = get_args(hint)[0]
        if (
            parameter.kind is parameter.KEYWORD_ONLY
            and (get_origin(hint) or hint) in _TYPE_NAMES
        ):
            types[name] = hint
    return types


def parse_named(job: Callable, raw_args: Mapping[str, str]) -> dict[str, object]:
    """Parse named string arguments into the job's parameter types.

    Lists and maps are given as JSON, and composite map keys are dot-separated.
    Raises `ValueError` for an unknown parameter or a value that can't be parsed as its type.
    """
    types, parsed = get_parameter_types(job), {}
    for name, text in raw_args.items():
        if name not in types:
            raise ValueError(
                f"{job.__name__} has no parameter {name}; it takes {', '.join(types) or 'none'}"
            )
        origin = get_origin(types[name])
        try:
            parsed[name] = _coerce_to_type(
                json.loads(text, parse_int=str, parse_float=str) if origin else text,
                types[name],
            )
        except ValueError:
            expected = _TYPE_NAMES[origin or types[name]]
            raise ValueError(
                f"{name} of {job.__name__} must be of type {expected}, not {text!r}"
            ) from None
    return parsed


def parse_positional(job: Callable, raw_args: Sequence[str]) -> dict[str, object]:
    """Parse positional string arguments as in `parse_named`. Omitted trailing parameters keep their defaults."""
    names = list(get_parameter_types(job))
    if len(raw_args) > len(names):
        raise ValueError(
            f"{job.__name__} takes {len(names)} parameters, not {len(raw_args)}"
        )
    return parse_named(job, dict(zip(names, raw_args, strict=False)))


def _coerce_to_type(value: object, hint: type) -> object:
    origin = get_origin(hint)
    type_args = get_args(hint)
    if origin is Sequence and isinstance(value, list):
        return [_coerce_to_type(item, type_args[0]) for item in value]
    if origin is Mapping and isinstance(value, dict):
        return {
            _coerce_to_type(key, type_args[0]): _coerce_to_type(item, type_args[1])
            for key, item in value.items()
        }
    if origin is tuple and isinstance(value, str):
        return tuple(
            _coerce_to_type(*pair)
            for pair in zip(value.split("."), type_args, strict=True)
        )
    if (
        origin is None
        and isinstance(value, str)
        and (hint is str or re.fullmatch(_NUMBER_PATTERNS[hint], value))
    ):
        return hint(value)
    raise ValueError(f"{value!r} is not a {hint}")
