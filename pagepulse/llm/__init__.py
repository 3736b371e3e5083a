"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them."""

from pagepulse.session import register_module_by_value

register_module_by_value(__name__)
