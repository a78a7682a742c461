"""Domain-agnostic DataFrame operators that tolerate heavy key skew."""
