"""Control over how plans run: where lineage is cut, and which actions run side by side."""
