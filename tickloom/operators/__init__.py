"""Generic key- and time-based DataFrame operators, independent of market logic and storage."""
