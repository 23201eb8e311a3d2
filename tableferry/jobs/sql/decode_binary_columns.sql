SELECT id, token, outcome FROM {{decoded_target}}
