"""Core data models: two cleaned views, two fact tables and the validated forecast."""
