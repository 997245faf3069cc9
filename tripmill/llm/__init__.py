"""Operators that turn a text corpus into training data for language models. No other package imports them."""

from tripmill.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
