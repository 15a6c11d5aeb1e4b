"""Plain-Python verdict parsing, for replies that come back from a model call in a task."""


def is_yes(reply) -> bool:
    """True when a text reply, stripped and lower-cased, starts with "yes"; else false."""
    return isinstance(reply, str) and reply.strip().lower().startswith("yes")
