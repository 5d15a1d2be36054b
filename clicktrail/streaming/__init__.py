"""The streaming application and helpers for managing stream input and query lifecycle."""
