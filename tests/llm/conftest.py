from hypothesis import settings

# Disable deadlines: Arrow loads its kernels lazily, which would count against the first example.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
