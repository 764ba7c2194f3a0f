${decoded_messages}
