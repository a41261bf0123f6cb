SELECT * EXCLUDE (is_reissued) FROM {{loadable_trips}} WHERE NOT is_reissued
