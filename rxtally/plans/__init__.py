"""End-to-end jobs that read stored inputs and write their outputs to a warehouse."""
