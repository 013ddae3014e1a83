SELECT line FROM $render_weblog
