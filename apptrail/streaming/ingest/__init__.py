"""Jobs that archive, route and monitor raw messages."""
