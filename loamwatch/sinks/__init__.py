"""Sinks for topics, lake and warehouse tables, and file exports."""
