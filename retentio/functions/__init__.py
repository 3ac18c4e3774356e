"""Part of retentio; see the package docstring."""
