"""Data sources and storage: table schemas, landed JSON files and warehouse tables."""
