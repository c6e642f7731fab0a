from hypothesis import HealthCheck, settings

# Generate deterministic examples, and disable time limits because Spark may slow the machine down.
settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
